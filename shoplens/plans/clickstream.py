"""Jobs over the click-stream (`behavior_log`): ingest, traffic reports, sessions, dwell.

All reports start from `clean_events`: one row per distinct valid log_id. Per-user
work (sessions, forward fill) is split by user and day first, so the crawler
account, which holds a large share of all events, is spread over many tasks; the
pieces are then stitched per user on a table with one row per piece.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.sources.state_table import is_no_table
from shoplens.operators.joins import attach_scalars, join_on
from shoplens.operators.ranks import exact_quantiles
from shoplens.operators.stat_tests import div, jarque_bera, ttest_independent
from shoplens.plans.common import (
    BEHAVIORS,
    CLEAN_EVENTS_CTE,
    PRODUCT_TOP_CTE,
    category_tree,
    clean_events,
    event_validity,
    is_clean_event,
    normalize_events,
)
from shoplens.session import job_dir, materialize
from shoplens.sources.tables import load

EVENT_COLUMNS = [
    "log_id", "user_id", "product_id", "category_id", "behavior", "event_time",
    "event_date", "ingest_time", "device", "dwell_seconds", "referrer",
]
SESSION_GAP_SECONDS = 30 * 60
# Groups whose values are sent to all rows, at most.
BROADCAST_GROUPS = 100_000
SESSION_GAP = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(load(spark, tables_dir, "behavior_log"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """end - start in seconds, with fractions, for TIMESTAMP_NTZ columns."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / 1e6


# ---------------------------------------------------------------- ingest


def quarantine_rows(log: DataFrame) -> DataFrame:
    """Each invalid distinct log_id once, with the names of the rules it breaks."""
    rules = event_validity(log)
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))
    invalid = log.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return invalid.dropDuplicates(["log_id"])


def ingest_events(log: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write the cleaned event table, partitioned by event_date, and the quarantine.

    Overwrites both, so a rerun replaces its output instead of adding to it. The
    rebalance hint lets adaptive execution group rows by date before the write,
    splitting busy dates and merging quiet ones, so each date gets a few files
    of even size rather than one small file from every task.
    """
    events = clean_events(log).select(*EVENT_COLUMNS).hint("rebalance", "event_date")
    events.write.mode("overwrite").partitionBy("event_date").parquet(out_path)
    quarantine_rows(log).write.mode("overwrite").parquet(quarantine_path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*EVENT_COLUMNS)



# The cleaned event table in DuckDB SQL, for checking the ingest jobs.
INGEST_BEHAVIOR_LOG_SQL = """
SELECT DISTINCT ON (log_id) log_id, user_id, product_id, category_id,
       lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) AS behavior, event_time,
       CAST(event_time AS DATE) AS event_date, ingest_time,
       lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) AS device,
       CASE WHEN isnan(dwell_seconds) OR dwell_seconds < 0 THEN NULL ELSE dwell_seconds END AS dwell_seconds,
       referrer
FROM behavior_log
WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) IN ('pv', 'fav', 'cart', 'buy')
  AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_time >= TIMESTAMP '2026-01-01' AND event_time < TIMESTAMP '2026-07-01'
"""


def ingest_behavior_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest of the raw click-stream into the cleaned event table; returns the table."""
    out_dir = out_dir or job_dir(spark, "ingest_behavior_log")
    ingest_events(load(spark, tables_dir, "behavior_log"), f"{out_dir}/events", f"{out_dir}/quarantine")
    return read_events(spark, f"{out_dir}/events")


def load_arrival_days(
    spark: SparkSession, log: DataFrame, target: str, quarantine: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Merge the click-stream rows that arrived on `days` (all days when None) into `target`.

    Rows whose log_id is already in the target are skipped, so repeating a day, or
    a failed run, adds nothing twice. The day's invalid rows replace that day's
    quarantine partition. Returns the rows this run added.
    """
    batch = log.withColumn("load_date", F.to_date("ingest_time"))
    if days is not None:
        batch = batch.where(F.col("load_date").isin(list(days)))
    new = clean_events(batch.drop("load_date")).select(*EVENT_COLUMNS)
    try:
        existing = spark.read.parquet(target).select("log_id")
        new = new.join(existing, "log_id", "left_anti")
    except AnalysisException as error:
        if not is_no_table(error):
            raise
    # Materialize the rows to add before appending to the table they were checked against.
    added = new.checkpoint(eager=True)
    added.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(target)
    (
        quarantine_rows(batch.drop("load_date"))
        .withColumn("load_date", F.to_date("ingest_time"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(quarantine)
    )
    return added


def incremental_behavior_load(
    spark: SparkSession, tables_dir: str, days: Sequence[dt.date] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Load arrival days of the click-stream into the event table; returns the added rows."""
    out_dir = out_dir or job_dir(spark, "incremental_behavior_load")
    return load_arrival_days(
        spark, load(spark, tables_dir, "behavior_log"), f"{out_dir}/events", f"{out_dir}/quarantine", days
    )



# Raw rows with NaN and -1 dwell made null, in DuckDB SQL, for checking the Spark job.
NORMALIZE_DWELL_SQL = """
SELECT log_id, ingest_time, CASE WHEN isnan(dwell_seconds) OR dwell_seconds = -1 THEN NULL ELSE dwell_seconds END AS dwell_seconds
FROM behavior_log
"""


def normalize_dwell_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, with NaN and the sentinel -1 in dwell_seconds made NULL."""
    return normalize_dwell(load(spark, tables_dir, "behavior_log"))


def normalize_dwell(log: DataFrame) -> DataFrame:
    d = F.col("dwell_seconds")
    return log.select("log_id", "ingest_time", F.when(~F.isnan(d) & (d != -1), d).alias("dwell_seconds"))


# ---------------------------------------------------------------- reports


def traffic_by_day(events: DataFrame) -> DataFrame:
    """Daily counts per behavior, visitors, buyers and conversion.

    Users are first reduced to one row per day and user (partially aggregated on
    the map side), so distinct counts need no second distinct aggregation.
    """
    return traffic_from_user_days(user_day_counts(events))


def user_day_counts(events: DataFrame) -> DataFrame:
    """Events per behavior for each day and user."""
    return events.groupBy("event_date", "user_id").agg(*[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS])


def traffic_from_user_days(per_user: DataFrame) -> DataFrame:
    """The daily report from one row per day and user with per-behavior counts."""
    return per_user.groupBy("event_date").agg(
        F.sum("pv").alias("pv"),
        F.sum("fav").alias("favs"),
        F.sum("cart").alias("carts"),
        F.sum("buy").alias("buys"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("buy") > 0).alias("buyers"),
    ).withColumn("conversion", F.col("buyers") / F.col("visitors"))



# The daily traffic report in DuckDB SQL, for checking the Spark job.
DAILY_TRAFFIC_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT CAST(event_time AS DATE) AS event_date,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') / count(DISTINCT user_id) AS conversion
FROM clean GROUP BY 1
"""


def daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_by_day(_events(spark, tables_dir))



# Activity by hour of day and behavior in DuckDB SQL, for checking the Spark job.
HOURLY_ACTIVITY_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, behavior, count(*) AS events,
       count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY behavior) AS share
FROM clean GROUP BY 1, 2
"""


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per hour of day and behavior, with each hour's share."""
    e = _events(spark, tables_dir).withColumn("hour", F.hour("event_time"))
    agg = e.groupBy("hour", "behavior").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    per_behavior = Window.partitionBy("behavior")
    return agg.withColumn("share", F.col("events") / F.sum("events").over(per_behavior))



# Devices by behaviors in DuckDB SQL, for checking the Spark job.
BEHAVIOR_PIVOT_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT lower(regexp_replace(b.device, '^\\s+|\\s+$', '', 'g')) AS device,
       count(*) FILTER (WHERE c.behavior = 'pv') AS pv,
       count(*) FILTER (WHERE c.behavior = 'fav') AS fav,
       count(*) FILTER (WHERE c.behavior = 'cart') AS cart,
       count(*) FILTER (WHERE c.behavior = 'buy') AS buy,
       count(*) AS total
FROM clean c JOIN (SELECT DISTINCT log_id, device FROM behavior_log) b USING (log_id)
GROUP BY 1
"""


def behavior_pivot_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean event counts, devices as rows and behaviors as columns."""
    p = _events(spark, tables_dir).groupBy("device").pivot("behavior", list(BEHAVIORS)).count().fillna(0, list(BEHAVIORS))
    return p.select("device", *BEHAVIORS, sum((F.col(b) for b in BEHAVIORS), F.lit(0)).cast("long").alias("total"))



# Late arrivals per event day in DuckDB SQL, for checking the Spark job.
LATE_ARRIVAL_SQL = "WITH " + CLEAN_EVENTS_CTE + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) / count(*) AS late_share,
       max(epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM clean GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, those ingested over an hour late, and the largest delay."""
    delay = seconds_between("event_time", "ingest_time")
    return (
        _events(spark, tables_dir)
        .withColumn("_delay", delay)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > 3600).alias("late"),
            F.max("_delay").alias("max_delay_seconds"),
        )
        .select("event_date", "events", "late", (F.col("late") / F.col("events")).alias("late_share"), "max_delay_seconds")
    )



# Daily buys with gaps filled, trailing mean and growth, in DuckDB SQL.
DAILY_BUY_TREND_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, d AS (SELECT CAST(range AS DATE) AS event_date FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY)),
b AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS buys FROM clean WHERE behavior = 'buy' GROUP BY 1),
j AS (SELECT d.event_date, coalesce(b.buys, 0) AS buys FROM d LEFT JOIN b USING (event_date))
SELECT event_date, buys,
       avg(buys) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_mean_7,
       CASE WHEN lag(buys) OVER (ORDER BY event_date) > 0
            THEN (buys - lag(buys) OVER (ORDER BY event_date)) / lag(buys) OVER (ORDER BY event_date) END AS growth
FROM j
"""


def daily_buy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys per day over the whole period (missing days are 0), 7-day trailing mean, growth."""
    e = _events(spark, tables_dir).where(F.col("behavior") == "buy")
    counts = e.groupBy("event_date").agg(F.count(F.lit(1)).alias("buys"))
    days = counts.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(dt.date(2026, 1, 1)), F.lit(dt.date(2026, 6, 30)))).alias("event_date")
    )
    filled = days.join(counts, "event_date", "left").withColumn("buys", F.coalesce("buys", F.lit(0)).cast("long"))
    # One row per calendar day (181 rows), so a single ordered window is cheap.
    w = Window.orderBy("event_date")
    prev = F.lag("buys").over(w)
    return filled.select(
        "event_date",
        "buys",
        F.avg("buys").over(w.rowsBetween(-6, 0)).alias("trailing_mean_7"),
        F.when(prev > 0, (F.col("buys") - prev) / prev).alias("growth"),
    )



# Monthly retention of first-activity cohorts in DuckDB SQL, for checking the Spark job.
COHORT_RETENTION_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS m FROM clean),
cohort AS (SELECT user_id, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
grid AS (
    SELECT s.cohort_month, CAST(o AS INTEGER) AS month_offset, s.cohort_size
    FROM sizes s, range(0, 6) r(o)
    WHERE s.cohort_month + to_months(CAST(o AS INTEGER)) <= DATE '2026-06-01'
),
hits AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
           count(*) AS active
    FROM active a JOIN cohort c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(h.active, 0) AS active,
       coalesce(h.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN hits h USING (cohort_month, month_offset)
"""


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-activity month's users active in each later month."""
    e = _events(spark, tables_dir).select("user_id", F.trunc("event_date", "month").alias("month"))
    active = e.distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "user_id")
        .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last = F.lit(dt.date(2026, 6, 1))
    grid = sizes.withColumn(
        "month_offset", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int")))
    )
    return (
        grid.join(counts, ["cohort_month", "month_offset"], "left")
        .withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
        .select("cohort_month", "month_offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))
    )



# View-to-cart and view-to-buy funnels per top category in DuckDB SQL.
CONVERSION_FUNNEL_SQL = "WITH " + CLEAN_EVENTS_CTE + "," + PRODUCT_TOP_CTE + """
, ev AS (
    SELECT c.user_id, c.behavior, t.top_category_id
    FROM clean c JOIN (SELECT DISTINCT log_id, category_id FROM behavior_log) b USING (log_id)
    JOIN tree t ON b.category_id = t.category_id
    WHERE t.top_category_id IS NOT NULL
), f AS (
    SELECT top_category_id,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
           count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
    FROM ev GROUP BY 1
)
SELECT f.top_category_id, k.name AS top_name, viewers, carters, buyers,
       CASE WHEN viewers > 0 THEN carters / viewers END AS view_to_cart,
       CASE WHEN viewers > 0 THEN buyers / viewers END AS view_to_buy
FROM f JOIN categories k ON k.category_id = f.top_category_id
"""


def conversion_funnel_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers, carters and buyers per top-level category, and funnel rates."""
    cats = load(spark, tables_dir, "categories")
    tree = category_tree(cats).select("category_id", "top_category_id").where(F.col("top_category_id").isNotNull())
    e = _events(spark, tables_dir).join(tree, "category_id")
    users = e.select("top_category_id", "behavior", "user_id").distinct()
    agg = users.groupBy("top_category_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("viewers"),
        F.count_if(F.col("behavior") == "cart").alias("carters"),
        F.count_if(F.col("behavior") == "buy").alias("buyers"),
    )
    names = cats.select(F.col("category_id").alias("top_category_id"), F.col("name").alias("top_name"))
    return agg.join(names, "top_category_id", "left").select(
        "top_category_id",
        "top_name",
        "viewers",
        "carters",
        "buyers",
        div(F.col("carters"), F.col("viewers")).alias("view_to_cart"),
        div(F.col("buyers"), F.col("viewers")).alias("view_to_buy"),
    )



# Top ten products by distinct buyers per logged category in DuckDB SQL.
TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, per AS (
    SELECT b.category_id, c.product_id, count(DISTINCT c.user_id) AS buyers, count(*) AS buys
    FROM clean c JOIN (SELECT DISTINCT log_id, category_id FROM behavior_log) b USING (log_id)
    WHERE c.behavior = 'buy' AND b.category_id IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY buyers DESC, product_id) AS INTEGER) AS rank
    FROM per
)
SELECT category_id, rank, product_id, buyers, buys FROM ranked WHERE rank <= 10
"""


def top_products_per_category(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The products with the most distinct buyers in each leaf category (ties: smaller id)."""
    e = _events(spark, tables_dir).where((F.col("behavior") == "buy") & F.col("category_id").isNotNull())
    per_user = e.groupBy("category_id", "product_id", "user_id").agg(F.count(F.lit(1)).alias("_b"))
    per_product = per_user.groupBy("category_id", "product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_b").alias("buys")
    )
    w = Window.partitionBy("category_id").orderBy(F.col("buyers").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("category_id", "rank", "product_id", "buyers", "buys")
    )


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and HyperLogLog++ distinct visitors (1% standard error) per day."""
    return _events(spark, tables_dir).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", 0.01).alias("visitors")
    )


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of dwell per behavior from a bounded-size sketch."""
    e = _events(spark, tables_dir).where(F.col("dwell_seconds").isNotNull())
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9, 0.99], 10000)
    return e.groupBy("behavior").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "behavior", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_products(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most viewed products: partial counts per map task, then a per-partition top-k.

    The counts are exact, which is within any error bound; the top-k runs as a
    TakeOrderedAndProject, so no full sort of the products is needed.
    """
    e = _events(spark, tables_dir).where(F.col("behavior") == "pv")
    counts = e.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    best = counts.orderBy(F.col("views").desc(), F.col("product_id").asc()).limit(top)
    w = Window.orderBy(F.col("views").desc(), F.col("product_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "product_id", "views")


# ---------------------------------------------------------------- sessions and fills


def sessionize(events: DataFrame) -> DataFrame:
    """Sessions per user: a new session after more than 30 idle minutes. Copies of a log_id count once.

    Events are first cut into fragments inside (user, day) pieces, so a user with a
    huge share of the events still spreads over many tasks. Copies fall into the same
    piece, next to each other. A fragment table (one row per fragment) is then stitched
    per user: a fragment starting within 30 minutes of the previous fragment's end
    continues its session. Only fragments near midnight can belong to a longer session,
    so only these keep their products by name; of others the number is enough.
    """
    gap = F.expr(SESSION_GAP)
    e = events.select("user_id", "log_id", "event_time", (F.col("behavior") == "buy").alias("_buy"), "product_id")
    e = e.withColumn("_day", F.to_date("event_time"))
    w = Window.partitionBy("user_id", "_day").orderBy("event_time", "log_id")
    e = e.withColumns({"_prev": F.lag("event_time").over(w), "_copy": F.lag("log_id").over(w).eqNullSafe(F.col("log_id"))})
    e = e.where(~F.col("_copy")).withColumn("_new", (F.col("_prev").isNull() | (F.col("event_time") > F.col("_prev") + gap)).cast("int"))
    e = e.withColumn("_frag", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    frags = e.groupBy("user_id", "_day", "_frag").agg(
        F.min("event_time").alias("_start"),
        F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.count_if("_buy").alias("_buys"),
        F.collect_set("product_id").alias("_products"),
    )
    at_edge = (F.to_date(F.col("_start") - gap) < F.col("_day")) | (F.to_date(F.col("_end") + gap) > F.col("_day"))
    frags = frags.select(
        "user_id", "_start", "_end", "_events", "_buys",
        F.when(~at_edge, F.size("_products")).otherwise(0).alias("_inner"),
        F.when(at_edge, F.col("_products")).alias("_products"),
    )
    wf = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(wf)
    frags = frags.withColumn("_starts", (prev_end.isNull() | (F.col("_start") > prev_end + gap)).cast("int"))
    frags = frags.withColumn("session_no", F.sum("_starts").over(wf.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    # One row per product of a fragment near midnight, the first of which carries its counts.
    parts = frags.select("user_id", "session_no", "_start", "_end", "_events", "_buys", "_inner", F.posexplode_outer("_products").alias("_at", "_product"))
    first = F.coalesce("_at", F.lit(0)) == 0
    return parts.groupBy("user_id", "session_no").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum(F.when(first, F.col("_events")).otherwise(0)).alias("events"),
        F.sum(F.when(first, F.col("_buys")).otherwise(0)).alias("buys"),
        (F.sum("_inner") + F.countDistinct("_product")).alias("products"),
    )



# Sessions split at gaps above 30 minutes, in DuckDB SQL, for checking the Spark job.
USER_SESSIONS_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, o AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, log_id) AS prev FROM clean
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time, log_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM o
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT product_id) AS products
FROM s GROUP BY 1, 2
"""


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of all clean events."""
    log = load(spark, tables_dir, "behavior_log")
    return sessionize(normalize_events(log.where(is_clean_event())))


def forward_fill(events: DataFrame, value: str, out: str) -> DataFrame:
    """Each user's most recent non-null `value` at or before each event.

    Filled inside (user, day) pieces; a piece's leading gaps take the last value
    of the user's earlier pieces, found on a table with one row per piece.
    """
    e = events.withColumn("_day", F.to_date("event_time"))
    order = ["event_time", "log_id"]
    w = Window.partitionBy("user_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    pieces = e.groupBy("user_id", "_day").agg(F.max_by(value, known).alias("_piece_last"))
    wp = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = pieces.select("user_id", "_day", F.last("_piece_last", ignorenulls=True).over(wp).alias("_carry"))
    return e.join(carry, ["user_id", "_day"]).withColumn(out, F.coalesce("_local", "_carry")).drop(
        "_day", "_local", "_carry"
    )



# Each user's last known dwell carried forward, in DuckDB SQL, for checking the Spark job.
FILL_DWELL_FORWARD_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, v AS (
    SELECT log_id, user_id, event_time,
           CASE WHEN isnan(dwell_seconds) OR dwell_seconds < 0 THEN NULL ELSE dwell_seconds END AS dwell_seconds
    FROM clean
)
SELECT log_id, user_id, event_time, dwell_seconds,
       last_value(dwell_seconds IGNORE NULLS) OVER (
           PARTITION BY user_id ORDER BY event_time, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS dwell_filled
FROM v
"""


def fill_dwell_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _events(spark, tables_dir).select("log_id", "user_id", "event_time", "dwell_seconds")
    filled = forward_fill(e, "dwell_seconds", "dwell_filled")
    return filled.select("log_id", "user_id", "event_time", "dwell_seconds", "dwell_filled")


# ---------------------------------------------------------------- dwell statistics


def describe_column(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """n, mean, sd, min, exact quartiles, max, population skewness and excess kurtosis."""
    x = F.col(col)
    moments = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("sd"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    )
    q = exact_quantiles(df, col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by).drop("n")
    return join_on(moments, q, by).select(
        *by, "n", "mean", "sd", "min", "q1", "median", "q3", "max", "skewness", "kurtosis"
    )



# Dwell-time description per behavior in DuckDB SQL, for checking the Spark job.
DESCRIBE_DWELL_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, v AS (
    SELECT behavior, CASE WHEN isnan(dwell_seconds) OR dwell_seconds < 0 THEN NULL ELSE dwell_seconds END AS x
    FROM clean
), k AS (SELECT behavior, avg(x) AS mu FROM v GROUP BY 1),
m AS (
    SELECT v.behavior, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
           avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4
    FROM v JOIN k USING (behavior) GROUP BY 1
)
SELECT behavior, n, mean, sd, min, q1, median, q3, max,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m
"""


def describe_dwell_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_column(_events(spark, tables_dir), "dwell_seconds", ["behavior"])


def winsorize(df: DataFrame, col: str, out: str, by: Sequence[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip `col` to its exact lower and upper quantiles within each group; NULL stays NULL.

    The bounds of up to BROADCAST_GROUPS groups go to the rows; with more groups, rows are shuffled.
    """
    bounds = materialize(exact_quantiles(df, col, {"_lo": lower, "_hi": upper}, by).drop("n"))
    if bounds.count() <= BROADCAST_GROUPS:
        bounds = F.broadcast(bounds)
    x = F.col(col)
    clipped = F.when(x.isNotNull(), F.least(F.greatest(x, F.col("_lo")), F.col("_hi")))
    return join_on(df, bounds, by, "left").withColumn(out, clipped).drop("_lo", "_hi")



# Dwell clipped to its 1st and 99th percentiles per behavior, in DuckDB SQL.
WINSORIZE_DWELL_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, v AS (
    SELECT log_id, behavior,
           CASE WHEN isnan(dwell_seconds) OR dwell_seconds < 0 THEN NULL ELSE dwell_seconds END AS dwell_seconds
    FROM clean
), q AS (
    SELECT behavior, quantile_cont(dwell_seconds, 0.01) AS lo, quantile_cont(dwell_seconds, 0.99) AS hi FROM v GROUP BY 1
)
SELECT log_id, behavior, dwell_seconds,
       CASE WHEN dwell_seconds IS NOT NULL THEN least(greatest(dwell_seconds, lo), hi) END AS dwell_clipped
FROM v JOIN q USING (behavior)
"""


def winsorize_dwell_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _events(spark, tables_dir).select("log_id", "behavior", "dwell_seconds")
    return winsorize(e, "dwell_seconds", "dwell_clipped", ["behavior"])


def dwell_buy_vs_view_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch's t test of dwell seconds, buy events against page views."""
    e = _events(spark, tables_dir).where(F.col("dwell_seconds").isNotNull())
    return ttest_independent(e, "dwell_seconds", "behavior", "buy", "pv").select(
        "n", "n_a", "n_b", "mean_a", "mean_b", "statistic", "dof", "p_value"
    )


def dwell_normality_jarque_bera(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jarque-Bera normality test of log dwell seconds per device."""
    e = _events(spark, tables_dir).where(F.col("dwell_seconds") > 0)
    return jarque_bera(e.withColumn("_x", F.log("dwell_seconds")), "_x", ["device"])



# Device codes by falling event count, in DuckDB SQL, for checking the Spark job.
DEVICE_ENCODING_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, d AS (SELECT nullif(lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')), '') AS device FROM clean),
c AS (SELECT device, count(*) AS rows FROM d GROUP BY 1)
SELECT device, CAST(row_number() OVER (ORDER BY rows DESC, device COLLATE "C") - 1 AS INTEGER) AS code, rows
FROM c WHERE device IS NOT NULL
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM c WHERE device IS NOT NULL) AS INTEGER),
       coalesce((SELECT rows FROM c WHERE device IS NULL), 0)
"""


def device_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes for devices by falling event count; one shared code for missing or unseen."""
    e = _events(spark, tables_dir).withColumn("device", F.when(F.col("device") != "", F.col("device")))
    counts = e.groupBy("device").agg(F.count(F.lit(1)).alias("rows"))
    levels = counts.where(F.col("device").isNotNull())
    # One row per distinct device level, so one ordered window is cheap.
    coded = levels.withColumn(
        "code", (F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("device").asc())) - 1).cast("int")
    )
    missing = counts.where(F.col("device").isNull()).select("rows")
    extra = attach_scalars(
        levels.agg(F.count(F.lit(1)).cast("int").alias("code")),
        missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")),
    ).select(F.lit(None).cast("string").alias("device"), "code", "rows")
    return coded.select("device", "code", "rows").unionByName(extra)


# Least spread of the daily event rate. Most users may share one rate, which must not hide a crawler.
MIN_RATE_MAD = 0.1

# Users with outlying event rates in DuckDB SQL, for checking the Spark job.
CRAWLER_DETECTION_SQL = "WITH " + CLEAN_EVENTS_CTE + """
, users AS (
    SELECT user_id, count(*) AS events, count(DISTINCT CAST(event_time AS DATE)) AS active_days,
           count(*) / count(DISTINCT CAST(event_time AS DATE)) AS rate
    FROM clean GROUP BY user_id
), middle AS (SELECT median(rate) AS m FROM users
), spread AS (SELECT m, greatest(median(abs(rate - m)), 0.1) AS mad FROM users, middle GROUP BY m
)
SELECT user_id, events, active_days, rate, 0.6745 * (rate - m) / mad AS robust_z FROM users, spread
WHERE 0.6745 * (rate - m) / mad > 3.5
"""


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose events per active day are extreme robust outliers (z from median and MAD)."""
    e = _events(spark, tables_dir)
    users = e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("event_date").alias("active_days")
    ).withColumn("rate", F.col("events") / F.col("active_days"))
    flagged = robust_outliers(users, "rate", threshold=3.5, upper_only=True, min_mad=MIN_RATE_MAD)
    return flagged.select("user_id", "events", "active_days", "rate", "robust_z")


def robust_outliers(
    df: DataFrame, col: str, by: Sequence[str] = (), threshold: float = 3.5, upper_only: bool = False, min_mad: float = 0.0
) -> DataFrame:
    """Rows whose 0.6745 (x - median) / MAD is beyond the threshold, with `robust_z`.

    Medians are exact. A MAD below `min_mad` is replaced by it; groups whose MAD is still 0 give no rows.
    """
    med = exact_quantiles(df, col, {"_med": 0.5}, by).drop("n")
    if by:
        with_med = join_on(df, med, by)
    else:
        with_med = attach_scalars(df, med)
    dev = with_med.withColumn("_dev", F.abs(F.col(col) - F.col("_med")))
    mad = exact_quantiles(dev, "_dev", {"_mad": 0.5}, by).drop("n")
    if by:
        scored = join_on(dev, mad, by)
    else:
        scored = attach_scalars(dev, mad)
    scored = scored.withColumn("_mad", F.greatest("_mad", F.lit(min_mad)))
    z = F.lit(0.6745) * (F.col(col) - F.col("_med")) / F.col("_mad")
    scored = scored.where(F.col("_mad") > 0).withColumn("robust_z", z)
    cond = F.col("robust_z") > threshold if upper_only else F.abs("robust_z") > threshold
    return scored.where(cond).drop("_dev", "_mad")  # keeps the group median as _med
