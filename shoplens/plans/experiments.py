"""A/B test analysis over `ab_exposures`.

Exposures are de-duplicated by exposure_id and read into arms ('control'/'a',
'treatment'/'b'). User-level tests use single-arm users only (`experiment_users`),
one row per experiment and user, so a heavy user weighs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.pvalues import p_chi2
from shoplens.functions.text import norm_lower
from shoplens.operators.stat_tests import (
    adjust_pvalues,
    ks_two_sample,
    mann_whitney,
    proportion_ztest,
    ttest_independent,
)
from shoplens.plans.common import experiment_users, exposure_arms
from shoplens.sources.tables import load


def _exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ab_exposures")


def conversion_ztest(users: DataFrame) -> DataFrame:
    z = proportion_ztest(users, "converted", "arm", "treatment", "control", ["experiment"])
    return z.select(
        "experiment",
        "n",
        F.col("n_b").alias("n_control"),
        F.col("n_a").alias("n_treatment"),
        F.col("rate_b").alias("rate_control"),
        F.col("rate_a").alias("rate_treatment"),
        "statistic",
        "dof",
        "p_value",
    )


def ab_conversion_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, two-proportion z test of user conversion, treatment against control."""
    return conversion_ztest(experiment_users(_exposures(spark, tables_dir)))


def revenue_welch(users: DataFrame) -> DataFrame:
    return ttest_independent(users, "revenue", "arm", "treatment", "control", ["experiment"])


def ab_revenue_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, Welch's t test of revenue per user, treatment against control."""
    return revenue_welch(experiment_users(_exposures(spark, tables_dir)))


def ab_sample_ratio_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, chi-square goodness of fit of users per arm against an even split."""
    users = experiment_users(_exposures(spark, tables_dir))
    c = users.groupBy("experiment").agg(
        F.count_if(F.col("arm") == "control").alias("n_control"),
        F.count_if(F.col("arm") == "treatment").alias("n_treatment"),
    )
    n = (F.col("n_control") + F.col("n_treatment")).cast("double")
    e = n / 2
    stat = F.when(e > 0, ((F.col("n_control") - e) ** 2 + (F.col("n_treatment") - e) ** 2) / e)
    out = c.select(
        "experiment",
        (F.col("n_control") + F.col("n_treatment")).alias("n"),
        "n_control",
        "n_treatment",
        stat.alias("statistic"),
        F.lit(1.0).alias("dof"),
    ).withColumn("p_value", p_chi2(F.col("statistic"), F.col("dof")))
    return out.withColumn("mismatch", F.col("p_value") < 0.001)



# Users exposed to both arms per experiment in DuckDB SQL, for checking the Spark job.
AB_CONTAMINATION_SQL = """
WITH e AS (
    SELECT DISTINCT ON (exposure_id) exposure_id, user_id, experiment,
           lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS v
    FROM ab_exposures
), arms AS (
    SELECT experiment, user_id,
           CASE WHEN v IN ('control', 'a') THEN 'control' WHEN v IN ('treatment', 'b') THEN 'treatment' END AS arm
    FROM e WHERE user_id IS NOT NULL
), per_user AS (
    SELECT experiment, user_id, count(DISTINCT arm) AS arms FROM arms WHERE arm IS NOT NULL GROUP BY 1, 2
)
SELECT experiment, count(*) AS users, count(*) FILTER (WHERE arms = 2) AS both_arms,
       count(*) FILTER (WHERE arms = 2) / count(*) AS share
FROM per_user GROUP BY 1
"""


def ab_contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, users exposed to both arms, who must be left out of the analysis."""
    e = exposure_arms(_exposures(spark, tables_dir).where(F.col("user_id").isNotNull()))
    per_user = e.groupBy("experiment", "user_id").agg((F.min("arm") != F.max("arm")).alias("_both"))
    return per_user.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("_both").alias("both_arms")
    ).withColumn("share", F.col("both_arms") / F.col("users"))


def ab_revenue_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, Mann-Whitney U test of revenue per user, treatment against control."""
    users = experiment_users(_exposures(spark, tables_dir))
    return mann_whitney(users, "revenue", "arm", "treatment", "control", ["experiment"])


def ab_minutes_ks_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, two-sample Kolmogorov-Smirnov test of minutes on site per exposure."""
    e = exposure_arms(_exposures(spark, tables_dir).where(F.col("minutes_on_site").isNotNull()))
    return ks_two_sample(e, "minutes_on_site", "arm", "treatment", "control", ["experiment"])


def ab_full_report_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion and revenue tests of every experiment, Holm-adjusted across the whole family."""
    users = experiment_users(_exposures(spark, tables_dir))
    conv = conversion_ztest(users).select("experiment", F.lit("conversion").alias("test"), "statistic", "p_value")
    rev = revenue_welch(users).select("experiment", F.lit("revenue").alias("test"), "statistic", "p_value")
    adjusted = adjust_pvalues(conv.unionByName(rev), "p_value", "holm")
    return adjusted.withColumn("significant", F.col("p_adjusted") < 0.05).select(
        "experiment", "test", "statistic", "p_value", "p_adjusted", "significant"
    )


def ab_platform_conversion_bh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion z tests per experiment and platform, Benjamini-Hochberg adjusted."""
    raw = _exposures(spark, tables_dir).where(F.col("converted").isNotNull())
    e = exposure_arms(raw).withColumn("platform", norm_lower("platform")).where(F.col("platform").isNotNull())
    z = proportion_ztest(e, "converted", "arm", "treatment", "control", ["experiment", "platform"])
    return adjust_pvalues(z, "p_value", "bh").select("experiment", "platform", "n", "statistic", "p_value", "p_adjusted")



# Exposure rows carrying every field a test needs, in DuckDB SQL.
DROP_INCOMPLETE_EXPOSURES_SQL = """
SELECT * FROM ab_exposures
WHERE user_id IS NOT NULL AND converted IS NOT NULL AND revenue IS NOT NULL
  AND variant IS NOT NULL AND regexp_replace(variant, '^\\s+|\\s+$', '', 'g') <> ''
"""


def drop_incomplete_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure rows carrying user, variant, conversion and revenue; copies kept as they are."""
    e = _exposures(spark, tables_dir)
    return e.where(
        F.col("user_id").isNotNull()
        & F.col("converted").isNotNull()
        & F.col("revenue").isNotNull()
        & F.col("variant").isNotNull()
        & (norm_lower("variant") != "")
    )


# Minutes on site by which the treatment may fall behind, and the risk of overlooking more.
MINUTES_MARGIN = 0.5
GUARDRAIL_LEVEL = 0.025


def ab_guardrail_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, whether the treatment costs users less than MINUTES_MARGIN on site (non-inferiority).

    A user's minutes are the mean over their exposures; users of both arms are left out.
    """
    exposures = exposure_arms(_exposures(spark, tables_dir).where(F.col("user_id").isNotNull()))
    minutes = F.when(~F.isnan("minutes_on_site"), F.col("minutes_on_site"))
    users = exposures.groupBy("experiment", "user_id").agg(F.min("arm").alias("arm"), F.max("arm").alias("_other"), F.avg(minutes).alias("minutes"))
    # The test is whether treatment users with the margin added stay longer.
    raised = F.col("minutes") + F.when(F.col("arm") == "treatment", F.lit(MINUTES_MARGIN)).otherwise(0)
    users = users.where(F.col("arm") == F.col("_other")).withColumn("minutes", raised)
    test = ttest_independent(users, "minutes", "arm", "treatment", "control", ["experiment"])
    upper = F.when(F.col("statistic") > 0, F.col("p_value") / 2).otherwise(1 - F.col("p_value") / 2)
    return test.withColumns({"mean_a": F.col("mean_a") - MINUTES_MARGIN, "p_value": upper}).withColumn(
        "non_inferior", F.col("p_value") < GUARDRAIL_LEVEL
    )
