"""Daily revenue a month ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.receipts import CATEGORY_REVENUE_DAILY_SQL, category_revenue_daily

SERIES_START, FORECAST_START, FORECAST_DAYS = "2026-01-01", "2026-06-01", 30
# Days that tell the current level, and those that tell weekdays apart.
LEVEL_DAYS, WEEKDAY_DAYS = 56, 112

# Forecast and actual revenue in DuckDB SQL, for checking the Spark job.
FORECAST_CATEGORY_REVENUE_SQL = "WITH s AS (" + CATEGORY_REVENUE_DAILY_SQL + """
), known AS (SELECT DISTINCT top_category_id FROM s WHERE order_date < DATE '2026-06-01'
), y AS (
    SELECT k.top_category_id, CAST(d AS DATE) AS day, coalesce(s.revenue, 0) AS revenue
    FROM known k CROSS JOIN generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY) g(d)
    LEFT JOIN s ON s.top_category_id = k.top_category_id AND s.order_date = CAST(d AS DATE)
), level AS (
    SELECT top_category_id, median(revenue) AS level FROM y WHERE day >= DATE '2026-06-01' - 56 AND day < DATE '2026-06-01' GROUP BY ALL
), weekday AS (
    SELECT top_category_id, dayofweek(day) AS w, median(revenue) AS typical FROM y
    WHERE day >= DATE '2026-06-01' - 112 AND day < DATE '2026-06-01' GROUP BY ALL
)
SELECT y.top_category_id, y.day AS order_date, (level + typical) / 2 AS forecast, y.revenue AS actual
FROM y JOIN level USING (top_category_id) JOIN weekday ON weekday.top_category_id = y.top_category_id AND w = dayofweek(y.day)
WHERE y.day >= DATE '2026-06-01'
"""


def daily_series(totals: DataFrame, group: str, day: str, value: str, start: str, days: int) -> DataFrame:
    """`value` for every group and day from `start` on, 0 on days without a row."""
    dates = F.sequence(F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), days - 1))
    every = totals.select(group).distinct().select(group, F.explode(dates).alias(day))
    return every.join(totals.select(group, day, value), [group, day], "left").na.fill(0.0, [value])


def forecast_days(past: DataFrame, group: str, day: str, value: str, start: str, days: int) -> DataFrame:
    """A forecast for every group and day from `start` on, from the days of `past` before it.

    It lies half way between the median of recent days and that of the same weekday over a longer
    time. Medians keep single large orders, of which daily revenue has many, from moving it, and
    the mean of both keeps chance differences between weekdays small.
    """
    first = F.lit(start).cast("date")
    past = past.where(F.col(day) < first)
    level = past.where(F.col(day) >= F.date_sub(first, LEVEL_DAYS)).groupBy(group).agg(F.median(value).alias("_level"))
    weekdays = past.where(F.col(day) >= F.date_sub(first, WEEKDAY_DAYS)).groupBy(group, F.weekday(day).alias("_weekday"))
    ahead = level.withColumn(day, F.explode(F.sequence(first, F.date_add(first, days - 1)))).withColumn("_weekday", F.weekday(day))
    both = ahead.join(weekdays.agg(F.median(value).alias("_typical")), [group, "_weekday"])
    return both.select(group, day, ((F.col("_level") + F.col("_typical")) / 2).alias("forecast"))


def forecast_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June's daily revenue per top category as forecast at the end of May, beside what came."""
    revenue = category_revenue_daily(spark, tables_dir).select("top_category_id", "order_date", "revenue")
    past = revenue.where(F.col("order_date") < F.lit(FORECAST_START).cast("date"))
    days = (date.fromisoformat(FORECAST_START) - date.fromisoformat(SERIES_START)).days
    series = daily_series(past, "top_category_id", "order_date", "revenue", SERIES_START, days)
    forecast = forecast_days(series, "top_category_id", "order_date", "revenue", FORECAST_START, FORECAST_DAYS)
    actual = forecast.join(revenue, ["top_category_id", "order_date"], "left")
    return actual.select("top_category_id", "order_date", "forecast", F.coalesce("revenue", F.lit(0.0)).alias("actual"))
