"""How long shoppers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import norm_lower
from shoplens.plans.common import CURRENT_RECEIPTS_CTE, MEMBER_LEVELS, PERIOD_END, paid_receipts, ts
from shoplens.sources.tables import load

# Survival until the second order in DuckDB SQL, for checking the Spark job.
TIME_TO_SECOND_ORDER_SQL = "WITH " + CURRENT_RECEIPTS_CTE + """
, orders AS (
    SELECT user_id, created_time, row_number() OVER (PARTITION BY user_id ORDER BY created_time, receipt_id) AS k,
           lead(created_time) OVER (PARTITION BY user_id ORDER BY created_time, receipt_id) AS second
    FROM cur WHERE status IN ('paid', 'shipped', 'completed') AND created_time < TIMESTAMP '2026-07-01'
), waits AS (
    SELECT CASE WHEN l IN ('bronze', 'silver', 'gold', 'platinum') THEN l ELSE 'unknown' END AS member_level,
           CAST(datesub('day', created_time, coalesce(second, TIMESTAMP '2026-07-01')) AS INTEGER) AS days, second IS NOT NULL AS again
    FROM orders o LEFT JOIN (SELECT user_id, lower(regexp_replace(member_level, '^\\s+|\\s+$', '', 'g')) AS l FROM shoppers) s
      ON o.user_id = s.user_id WHERE k = 1
), steps AS (
    SELECT a.member_level, a.days, count(*) AS repeats,
           (SELECT count(*) FROM waits b WHERE b.member_level = a.member_level AND b.days >= a.days) AS at_risk
    FROM waits a WHERE again GROUP BY a.member_level, a.days
)
SELECT member_level, days, at_risk, repeats,
       product(1 - repeats / at_risk) OVER (PARTITION BY member_level ORDER BY days) AS survival
FROM steps
"""


def kaplan_meier(waits: DataFrame, by: str, time: str, event: str) -> DataFrame:
    """Per group and time with events: how many were still at risk, had the event, and the share that survives it.

    Rows without the event are censored: they count as at risk up to their own time.
    """
    times = waits.groupBy(by, time).agg(F.count("*").alias("ending"), F.count_if(event).alias("repeats"))
    later = Window.partitionBy(by).orderBy(F.desc(time))
    earlier = Window.partitionBy(by).orderBy(time)
    steps = times.withColumn("at_risk", F.sum("ending").over(later)).where("repeats > 0")
    return steps.withColumn("survival", F.product(1 - F.col("repeats") / F.col("at_risk")).over(earlier)).drop("ending")


def time_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival curves of the days from first to second paid order, per membership level.

    Shoppers without a second order are censored at the end of the period.
    """
    orders = paid_receipts(load(spark, tables_dir, "receipts")).where(F.col("created_time") < ts(PERIOD_END))
    # Of a shopper's orders only the first two leave a task, however many there are.
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("created_time", "receipt_id"))
    two = orders.select("user_id", "created_time", place.alias("place")).where("place <= 2").groupBy("user_id").agg(
        F.min("created_time").alias("first"), F.max(F.when(F.col("place") == 2, F.col("created_time"))).alias("second")
    )
    days = F.timestamp_diff("DAY", "first", F.coalesce("second", ts(PERIOD_END))).cast("int")
    level = norm_lower("member_level")
    shoppers = load(spark, tables_dir, "shoppers").select("user_id", F.when(level.isin(*MEMBER_LEVELS), level).alias("member_level"))
    waits = two.join(shoppers, "user_id", "left").select(
        F.coalesce("member_level", F.lit("unknown")).alias("member_level"), days.alias("days"), F.col("second").isNotNull().alias("again")
    )
    return kaplan_meier(waits, "member_level", "days", "again").select("member_level", "days", "at_risk", "repeats", "survival")
