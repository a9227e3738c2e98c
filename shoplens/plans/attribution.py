"""Which referring sites led to buys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import norm_lower
from shoplens.operators.timelines import hour_number, running_sums
from shoplens.plans.common import CLEAN_EVENTS_CTE, clean_events
from shoplens.session import materialize
from shoplens.sources.tables import load

WINDOW_DAYS = 7
NO_SITE = "(none)"
# Touches of one user that are summed in one go.
SLICE_TOUCHES = 1 << 16

# Credit by site in DuckDB SQL, for checking the Spark job.
REFERRER_ATTRIBUTION_SQL = "WITH " + CLEAN_EVENTS_CTE.replace("dwell_seconds\n", "dwell_seconds, referrer\n") + """
, touches AS (
    SELECT user_id, event_time, log_id,
           nullif(lower(regexp_replace(regexp_extract(referrer, '^[\\s\\S]*?://([^/?#:]*)', 1), '^\\s+|\\s+$', '', 'g')), '') AS host
    FROM clean
), led AS (
    SELECT b.log_id AS buy, coalesce(t.host, '(none)') AS host, count(*) OVER (PARTITION BY b.log_id) AS n,
           row_number() OVER (PARTITION BY b.log_id ORDER BY t.event_time, t.log_id) AS place
    FROM clean b LEFT JOIN touches t ON t.host IS NOT NULL AND b.user_id = t.user_id
     AND t.event_time BETWEEN b.event_time - INTERVAL 7 DAY AND b.event_time
    WHERE b.behavior = 'buy'
)
SELECT host, count(*) FILTER (WHERE place = 1) AS first_touch, count(*) FILTER (WHERE place = n) AS last_touch, sum(1.0 / n) AS linear
FROM led GROUP BY host
"""


def referrer_host(url: str | Column) -> Column:
    """The host that a URL names, trimmed and lower-cased; null if it names none."""
    return F.nullif(norm_lower(F.regexp_extract(url, r"^[\s\S]*?://([^/?#:]*)", 1)), F.lit(""))


def attribute_buys(events: DataFrame) -> DataFrame:
    """Credit by host for the buys among clean events: to the first touch, to the last, and in equal shares to all.

    A buy's touches are the user's events with a referring host in the seven days up to the buy.
    They are numbered along each user, so a buy needs only the numbers of its first and last one,
    and equal shares are added where they begin and taken off behind their end. Nothing grows
    with the number of touches per buy.
    """
    time = F.col("event_time")
    span = F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    host = referrer_host("referrer")
    is_buy = F.col("behavior") == "buy"

    def mark(kind: int, at: Column, site: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.alias("at"), site.alias("host"))

    # At equal times a window opens before touches count, and closes behind them.
    no_site = F.lit(None).cast("string")
    marks = F.array(
        F.when(is_buy, mark(0, time - span, no_site)), F.when(host.isNotNull(), mark(1, time, host)), F.when(is_buy, mark(2, time, no_site))
    )
    timeline = events.select("user_id", "log_id", F.explode(F.array_compact(marks)).alias("mark")).select("user_id", "log_id", "mark.*")
    timeline = timeline.withColumns({"hour": hour_number("at"), "number": (F.col("kind") == 1).cast("long")})
    numbered = running_sums(timeline, "user_id", "hour", ["at", "kind", "log_id"], ["number"])
    numbered = materialize(numbered.select("user_id", "log_id", "kind", "host", "number"))

    buys = numbered.where("kind != 1").groupBy("user_id", "log_id").agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))

    def at_touch(number: Column, first_touch: int, last_touch: int, buys: int) -> Column:
        share = buys / (F.col("last") - F.col("first") + 1)
        counts = {"first_touch": F.lit(first_touch), "last_touch": F.lit(last_touch), "buys": F.lit(buys), "linear": share}
        return F.struct(number.alias("number"), *[c.alias(name) for name, c in counts.items()])

    credit = F.array(at_touch(F.col("first"), 1, 0, 1), at_touch(F.col("last"), 0, 1, 0), at_touch(F.col("last") + 1, 0, 0, -1))
    credits = buys.where("first <= last").select("user_id", F.explode(credit).alias("c")).select("user_id", "c.*")
    sums = [F.sum(c).alias(c) for c in ("first_touch", "last_touch", "buys", "linear")]
    credits = credits.groupBy("user_id", "number").agg(*sums)
    touches = numbered.where("kind = 1").select("user_id", "number", "host").join(credits, ["user_id", "number"], "left")
    touches = touches.na.fill(0).withColumn("slice", F.floor(F.col("number") / SLICE_TOUCHES))
    by_host = running_sums(touches, "user_id", "slice", ["number"], ["buys", "linear"]).groupBy("host").agg(*sums).where("buys > 0")
    n = F.count("*")
    alone = buys.where("first > last").groupBy(F.lit(NO_SITE).alias("host")).agg(n.alias("first_touch"), n.alias("last_touch"), n.cast("double").alias("linear"))
    # A site may be called like the lack of one.
    return by_host.drop("buys").union(alone).groupBy("host").agg(*[F.sum(c).alias(c) for c in alone.columns[1:]])


def referrer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit for the buys in the click-stream, by referring site."""
    return attribute_buys(clean_events(load(spark, tables_dir, "behavior_log")))
