"""Shared cleaning steps that many shop jobs start from.

Each function takes raw DataFrames and returns a cleaned DataFrame; nothing is
materialized, so Catalyst prunes columns and pushes filters into the Parquet scan
of whichever job uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import collapse_lower, norm_lower, trim_ws

BEHAVIORS = ("pv", "fav", "cart", "buy")
PERIOD_START = "2026-01-01 00:00:00"
PERIOD_END = "2026-07-01 00:00:00"

# Order of receipt statuses along their lifecycle; on equal updated_time the higher wins.
STATUS_RANK = {"created": 1, "paid": 2, "shipped": 3, "completed": 4, "refunded": 5, "cancelled": 6}
PAID_STATUSES = ("paid", "shipped", "completed")
MEMBER_LEVELS = ("bronze", "silver", "gold", "platinum")



# DuckDB SQL that states the clean-event rule on the raw table, as a CTE named
# clean; the SQL checks of the click-stream reports start from it.
CLEAN_EVENTS_CTE = """
clean AS (
    SELECT DISTINCT ON (log_id) log_id, user_id, product_id,
           lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) AS behavior,
           event_time, ingest_time, category_id, device, dwell_seconds
    FROM behavior_log
    WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) IN ('pv', 'fav', 'cart', 'buy')
      AND user_id IS NOT NULL AND product_id IS NOT NULL
      AND event_time >= TIMESTAMP '2026-01-01' AND event_time < TIMESTAMP '2026-07-01'
)
"""



# DuckDB SQL CTEs for the SQL checks of the receipt jobs: cur holds the current
# version of every receipt, top maps products to their level-1 category.
CURRENT_RECEIPTS_CTE = """
cur AS (
    SELECT DISTINCT ON (receipt_id) receipt_id, user_id, status, created_time, updated_time,
           lower(regexp_replace(pay_channel, '^\\s+|\\s+$', '', 'g')) AS pay_channel,
           paid_amount, shipping_fee, coupon_code
    FROM (SELECT * REPLACE (lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status) FROM receipts)
    ORDER BY receipt_id, updated_time DESC,
             CASE status WHEN 'created' THEN 1 WHEN 'paid' THEN 2 WHEN 'shipped' THEN 3
                         WHEN 'completed' THEN 4 WHEN 'refunded' THEN 5 WHEN 'cancelled' THEN 6 ELSE 0 END DESC
)
"""
PRODUCT_TOP_CTE = """
tree AS (
    SELECT c.category_id,
           CASE WHEN c.parent_id IS NULL THEN c.category_id
                WHEN p.parent_id IS NULL THEN p.category_id
                WHEN g.parent_id IS NULL THEN g.category_id END AS top_category_id
    FROM categories c
    LEFT JOIN categories p ON c.parent_id = p.category_id
    LEFT JOIN categories g ON p.parent_id = g.category_id
), top AS (
    SELECT pr.product_id, t.top_category_id
    FROM products pr JOIN tree t ON pr.category_id = t.category_id
    WHERE t.top_category_id IS NOT NULL
)
"""


def ts(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def in_period(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ts(PERIOD_START)) & (col < ts(PERIOD_END))


def clean_dwell(c: str | Column = "dwell_seconds") -> Column:
    """Dwell seconds with NaN and negative values made null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col) & (col >= 0), col)


def event_validity(log: DataFrame) -> dict[str, Column]:
    """The named rules a raw click-stream row must pass to be a clean event."""
    b = norm_lower("behavior")
    return {
        "bad_behavior": F.coalesce(~b.isin(*BEHAVIORS), F.lit(True)),
        "missing_user": F.col("user_id").isNull(),
        "missing_product": F.col("product_id").isNull(),
        "event_time_out_of_range": F.coalesce(~in_period("event_time"), F.lit(True)),
    }


def normalize_events(log: DataFrame) -> DataFrame:
    """Raw rows with behavior, device and dwell normalized and event_date added."""
    return log.select(
        "log_id",
        "user_id",
        "product_id",
        "category_id",
        norm_lower("behavior").alias("behavior"),
        "event_time",
        F.to_date("event_time").alias("event_date"),
        "ingest_time",
        norm_lower("device").alias("device"),
        clean_dwell().alias("dwell_seconds"),
        "referrer",
    )


def is_clean_event() -> Column:
    return (
        norm_lower("behavior").isin(*BEHAVIORS)
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & in_period("event_time")
    )


def clean_events(log: DataFrame) -> DataFrame:
    """One row per distinct valid log_id of the raw click-stream.

    Copies of a log_id are identical, so the validity filter runs before the
    de-duplication: it is pushed into the scan and shrinks the shuffle on log_id.
    """
    return normalize_events(log.where(is_clean_event())).dropDuplicates(["log_id"])


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def current_receipts(receipts: DataFrame) -> DataFrame:
    """The current version of every receipt: latest updated_time, ties to the higher status rank.

    A grouped max_by (with map-side partial aggregation) instead of a window, so
    the shuffle carries at most one candidate per receipt from each map task.
    """
    rank = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    status = norm_lower("status")
    cols = ["user_id", "created_time", "updated_time", "pay_channel", "paid_amount", "shipping_fee", "coupon_code"]
    versions = receipts.select(
        "receipt_id",
        F.struct(*[F.col(c) for c in cols], status.alias("status")).alias("v"),
        F.struct(F.col("updated_time"), F.coalesce(rank[status], F.lit(0))).alias("order_key"),
    )
    latest = versions.groupBy("receipt_id").agg(F.max_by("v", "order_key").alias("v"))
    return latest.select(
        "receipt_id",
        "v.user_id",
        "v.status",
        "v.created_time",
        "v.updated_time",
        "v.pay_channel",
        "v.paid_amount",
        "v.shipping_fee",
        "v.coupon_code",
    )


def paid_receipts(receipts: DataFrame) -> DataFrame:
    return current_receipts(receipts).where(F.col("status").isin(*PAID_STATUSES))


def line_value() -> Column:
    return F.col("qty") * F.col("unit_price") * (1 - F.coalesce(F.col("discount"), F.lit(0.0)))


def category_tree(categories: DataFrame) -> DataFrame:
    """category_id with its level, level-2 parent (for leaves) and level-1 ancestor."""
    c = categories.select("category_id", "parent_id", "level")
    p = categories.select(F.col("category_id").alias("p_id"), F.col("parent_id").alias("p_parent"))
    g = categories.select(F.col("category_id").alias("g_id"), F.col("parent_id").alias("g_parent"))
    t = c.join(p, c.parent_id == p.p_id, "left").join(g, F.col("p_parent") == F.col("g_id"), "left")
    top = (
        F.when(F.col("parent_id").isNull(), F.col("category_id"))
        .when(F.col("p_parent").isNull(), F.col("p_id"))
        .otherwise(F.when(F.col("g_parent").isNull(), F.col("g_id")))
    )
    return t.select("category_id", "level", "parent_id", top.alias("top_category_id"))


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shopper profile fields standardized; one row per user_id."""
    g = F.lower(trim_ws("gender"))
    email = F.lower(trim_ws("email"))
    level = F.lower(trim_ws("member_level"))
    nick = trim_ws("nickname")
    return shoppers.select(
        "user_id",
        F.when(nick != "", nick).alias("nickname"),
        F.when(g.isin("m", "male", "男"), F.lit("M")).when(g.isin("f", "female", "女"), F.lit("F")).alias("gender"),
        F.when(F.col("birth_year").between(1920, 2010), F.col("birth_year")).alias("birth_year"),
        collapse_lower("city").alias("city"),
        "signup_time",
        F.when(level.isin(*MEMBER_LEVELS), level).alias("member_level"),
        clean_income().alias("annual_income"),
        F.when(email.rlike(r"^[^@]+@[^@]+$"), email).alias("email"),
        "churned",
    )


def clean_income(c: str = "annual_income") -> Column:
    return F.when((F.col(c) >= 0) & (F.col(c) < 5_000_000), F.col(c))


def exposure_arms(exposures: DataFrame) -> DataFrame:
    """Distinct exposures with a readable arm: 'a'/control and 'b'/treatment.

    Arms are read from the trimmed, lower-cased variant; other values are dropped.
    """
    v = norm_lower("variant")
    arm = F.when(v.isin("control", "a"), F.lit("control")).when(v.isin("treatment", "b"), F.lit("treatment"))
    return exposures.withColumn("arm", arm).where(F.col("arm").isNotNull()).dropDuplicates(["exposure_id"])


def experiment_users(exposures: DataFrame) -> DataFrame:
    """One row per experiment and single-arm user: arm, converted flag and revenue.

    Users seen in both arms of an experiment are excluded.
    """
    e = exposure_arms(exposures.where(F.col("user_id").isNotNull()))
    users = e.groupBy("experiment", "user_id").agg(
        F.min("arm").alias("arm"),
        F.max("arm").alias("_other_arm"),
        F.coalesce(F.max(F.col("converted").cast("int")), F.lit(0)).alias("converted"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return users.where(F.col("arm") == F.col("_other_arm")).drop("_other_arm")
