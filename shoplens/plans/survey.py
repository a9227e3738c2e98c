"""Satisfaction survey jobs: typing and validation, NPS and tests across channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import blank_to_null, norm_lower, trim_ws
from shoplens.operators.joins import attach_scalars
from shoplens.operators.stat_tests import (
    anova_oneway,
    chi2_independence,
    kruskal_wallis,
    levene_test,
    ttest_paired,
    wilcoxon_signed_rank,
)
from shoplens.plans.common import MEMBER_LEVELS
from shoplens.session import job_dir
from shoplens.sources.tables import load, written

INCOME_BANDS = ("<50k", "50-100k", "100-200k", ">200k")
# Midpoint of each survey income band, in yuan.
INCOME_BAND_MIDPOINTS = [("<50k", 25000.0), ("50-100k", 75000.0), ("100-200k", 150000.0), (">200k", 250000.0)]

ANSWER_COLUMNS = [
    "response_id", "user_id", "submitted_time", "channel", "satisfaction", "rating_service",
    "rating_product", "nps", "age", "income_band", "comment", "invalid",
]


def _answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "survey_answers")


def _in_range(c: str, lo: int, hi: int) -> Column:
    return F.when(F.col(c).between(lo, hi), F.col(c))


def parse_age(c: str | Column) -> Column:
    """A typed age: whole number, optional '.0' and trailing '岁', kept when 10 to 100."""
    t = trim_ws(F.regexp_replace(trim_ws(c), "岁$", ""))
    whole = F.regexp_extract(t, r"^([0-9]{1,9})(\.0)?$", 1)
    n = F.when(whole != "", whole.cast("int"))
    return F.when(n.between(10, 100), n)


def typed_answers(raw: DataFrame) -> DataFrame:
    """Survey answers with typed, range-checked fields and the list of fields found invalid."""
    channel = F.lower(blank_to_null("channel"))
    band = F.lower(trim_ws("income_band"))
    typed = {
        "satisfaction": _in_range("satisfaction", 1, 5),
        "rating_service": _in_range("rating_service", 1, 5),
        "rating_product": _in_range("rating_product", 1, 5),
        "nps": _in_range("nps", 0, 10),
        "age": parse_age("age_text"),
        "income_band": F.when(band.isin(*INCOME_BANDS), band),
    }
    given = {
        "satisfaction": F.col("satisfaction").isNotNull(),
        "rating_service": F.col("rating_service").isNotNull(),
        "rating_product": F.col("rating_product").isNotNull(),
        "nps": F.col("nps").isNotNull(),
        "age": blank_to_null("age_text").isNotNull(),
        "income_band": blank_to_null("income_band").isNotNull(),
    }
    invalid = F.array_compact(F.array(*[F.when(given[k] & typed[k].isNull(), F.lit(k)) for k in typed]))
    return raw.select(
        "response_id",
        "user_id",
        "submitted_time",
        channel.alias("channel"),
        *[typed[k].alias(k) for k in typed],
        blank_to_null("comment").alias("comment"),
        invalid.alias("invalid"),
    ).select(*ANSWER_COLUMNS)


def clean_survey_answers(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write the typed answers of every response, and those with invalid values to the quarantine as well.

    Both paths default to new folders. Returns the typed answers.
    """
    typed = written(typed_answers(_answers(spark, tables_dir)), out_path or job_dir(spark, "clean_survey_answers"))
    written(typed.where(F.size("invalid") > 0), quarantine_path or job_dir(spark, "survey_quarantine"))
    return typed


def _channel_scores(spark: SparkSession, tables_dir: str, score: str, lo: int, hi: int) -> DataFrame:
    a = _answers(spark, tables_dir)
    return a.select(F.lower(blank_to_null("channel")).alias("channel"), _in_range(score, lo, hi).alias(score)).where(
        F.col("channel").isNotNull() & F.col(score).isNotNull()
    )



# Net promoter score per channel in DuckDB SQL, for checking the Spark job.
NPS_BY_CHANNEL_SQL = """
WITH kept AS (
    SELECT lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, nps
    FROM survey_answers
    WHERE nps BETWEEN 0 AND 10
)
SELECT channel, count(*) AS respondents,
       count(*) FILTER (WHERE nps >= 9) AS promoters,
       count(*) FILTER (WHERE nps IN (7, 8)) AS passives,
       count(*) FILTER (WHERE nps <= 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE nps >= 9) - count(*) FILTER (WHERE nps <= 6)) / count(*) AS nps_score
FROM kept WHERE channel IS NOT NULL AND channel <> '' GROUP BY 1
"""


def nps_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net promoter score per survey channel."""
    s = _channel_scores(spark, tables_dir, "nps", 0, 10)
    agg = s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("nps") >= 9).alias("promoters"),
        F.count_if(F.col("nps").between(7, 8)).alias("passives"),
        F.count_if(F.col("nps") <= 6).alias("detractors"),
    )
    return agg.withColumn("nps_score", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("respondents"))


def satisfaction_by_channel_kruskal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal-Wallis test of satisfaction across survey channels."""
    return kruskal_wallis(_channel_scores(spark, tables_dir, "satisfaction", 1, 5), "satisfaction", "channel")


def satisfaction_anova_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of satisfaction across channels, with eta squared."""
    s = _channel_scores(spark, tables_dir, "satisfaction", 1, 5)
    return anova_oneway(s, "satisfaction", "channel").select("n", "statistic", "dof", "dof2", "p_value", "eta_squared")


def satisfaction_levene_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-centred Levene test of equal satisfaction spread across channels."""
    s = _channel_scores(spark, tables_dir, "satisfaction", 1, 5)
    return levene_test(s, "satisfaction", "channel").select("n", "statistic", "dof", "dof2", "p_value")


def _rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _answers(spark, tables_dir).where(
        F.col("rating_service").between(1, 5) & F.col("rating_product").between(1, 5)
    )


def ratings_paired_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired t test of service against product ratings."""
    t = ttest_paired(_rating_pairs(spark, tables_dir), "rating_service", "rating_product")
    return t.select("n", "mean_diff", "statistic", "dof", "p_value")


def ratings_wilcoxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilcoxon signed-rank test of service against product ratings."""
    w = wilcoxon_signed_rank(_rating_pairs(spark, tables_dir), "rating_service", "rating_product")
    return w.select("n", "statistic", "dof", "p_value")


def satisfaction_level_chi2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of independence of satisfaction and membership level, with Cramér's V."""
    a = _answers(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("satisfaction").between(1, 5))
    level = norm_lower("member_level")
    s = load(spark, tables_dir, "shoppers").select("user_id", F.when(level.isin(*MEMBER_LEVELS), level).alias("level"))
    rows = a.select("user_id", "satisfaction").join(s.where(F.col("level").isNotNull()), "user_id")
    return chi2_independence(rows, "satisfaction", "level").select("n", "statistic", "dof", "p_value", "cramers_v")



# Each shopper's latest survey response in DuckDB SQL, for checking the Spark job.
LATEST_SURVEY_SQL = """
SELECT DISTINCT ON (user_id) user_id, response_id, submitted_time, channel, satisfaction, rating_service,
       rating_product, nps, age_text, income_band, comment
FROM survey_answers WHERE user_id IS NOT NULL
ORDER BY user_id, submitted_time DESC, response_id DESC
"""


def latest_survey_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's most recent response (ties to the larger response_id), as stored."""
    a = _answers(spark, tables_dir).where(F.col("user_id").isNotNull())
    cols = [c for c in a.columns if c != "user_id"]
    picked = a.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), F.struct("submitted_time", "response_id")).alias("_r")
    )
    return picked.select("user_id", *[F.col(f"_r.{c}").alias(c) for c in cols])



# Income band midpoints through the mapping, in DuckDB SQL, for checking the Spark job.
INCOME_BAND_RECODE_SQL = """
WITH m(band, income_mid) AS (VALUES ('<50k', 25000.0), ('50-100k', 75000.0), ('100-200k', 150000.0), ('>200k', 250000.0))
SELECT a.response_id, a.income_band, CAST(m.income_mid AS DOUBLE) AS income_mid, m.income_mid IS NOT NULL AS matched
FROM survey_answers a LEFT JOIN m ON lower(regexp_replace(a.income_band, '^\\s+|\\s+$', '', 'g')) = m.band
"""


def income_band_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income band midpoints looked up in a mapping table (a broadcast join of four rows)."""
    mapping = spark.createDataFrame(INCOME_BAND_MIDPOINTS, "_band string, income_mid double")
    a = _answers(spark, tables_dir).select("response_id", "income_band", F.lower(trim_ws("income_band")).alias("_band"))
    out = a.join(F.broadcast(mapping), "_band", "left")
    return out.select("response_id", "income_band", "income_mid", F.col("income_mid").isNotNull().alias("matched"))



WORD = r"[\p{L}\p{N}]+"

# Words of unhappy and happy customers in DuckDB SQL, for checking the Spark job.
COMPLAINT_WORDS_SQL = """
WITH r AS (
    SELECT satisfaction <= 2 AS sad, list_distinct(list_transform(regexp_extract_all(comment, '[\\p{L}\\p{N}]+'), lambda w: lower(w))) AS words
    FROM survey_answers WHERE satisfaction IN (1, 2, 4, 5) AND comment IS NOT NULL
), t AS (SELECT count(*) FILTER (WHERE sad) AS U, count(*) FILTER (WHERE NOT sad) AS H FROM r WHERE len(words) > 0
), w AS (
    SELECT word, count(*) FILTER (WHERE sad) AS u, count(*) FILTER (WHERE NOT sad) AS h
    FROM (SELECT sad, unnest(words) AS word FROM r) GROUP BY word
), s AS (
    SELECT word, w.u AS unhappy, w.h AS happy, w.u + 0.5 AS a, t.U - w.u + 0.5 AS b, w.h + 0.5 AS c, t.H - w.h + 0.5 AS d FROM w, t
)
SELECT word, unhappy, happy, ln(a / b) - ln(c / d) AS log_odds, (ln(a / b) - ln(c / d)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z FROM s
"""


def survey_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of the comments: how many unhappy and happy customers use it, and the smoothed log-odds between them.

    Words are runs of letters and digits of any script. Each answer counts once per word.
    """
    answers = load(spark, tables_dir, "survey_answers").where(F.col("satisfaction").isin(1, 2, 4, 5))
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(WORD), F.lit(0)), F.lower))
    answers = answers.select((F.col("satisfaction") <= 2).alias("sad"), words.alias("words")).where(F.size("words") > 0)
    totals = answers.agg(F.count_if("sad").alias("_sad"), F.count_if(~F.col("sad")).alias("_glad"))
    used = answers.select("sad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("sad").alias("unhappy"), F.count_if(~F.col("sad")).alias("happy")
    )
    with_totals = attach_scalars(used, totals)
    a, b = F.col("unhappy") + 0.5, F.col("_sad") - F.col("unhappy") + 0.5
    c, d = F.col("happy") + 0.5, F.col("_glad") - F.col("happy") + 0.5
    odds = F.log(a / b) - F.log(c / d)
    return with_totals.select("word", "unhappy", "happy", odds.alias("log_odds"), (odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z"))
