"""What customers pay for the same products over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.common import CURRENT_RECEIPTS_CTE, PRODUCT_TOP_CTE, category_tree, paid_receipts
from shoplens.sources.tables import load

# The price index in DuckDB SQL, for checking the Spark job.
CATEGORY_PRICE_INDEX_SQL = "WITH " + CURRENT_RECEIPTS_CTE + ", " + PRODUCT_TOP_CTE + """
, paid AS (
    SELECT top.top_category_id, l.product_id, CAST(date_trunc('month', cur.created_time) AS DATE) AS month_start, l.qty,
           l.unit_price * (1 - coalesce(l.discount, 0)) AS price
    FROM (SELECT DISTINCT * FROM receipt_lines) l JOIN cur ON l.receipt_id = cur.receipt_id JOIN top ON l.product_id = top.product_id
    WHERE cur.status IN ('paid', 'shipped', 'completed') AND l.qty > 0 AND l.unit_price * (1 - coalesce(l.discount, 0)) > 0
), monthly AS (SELECT top_category_id, product_id, month_start, sum(qty * price) / sum(qty) AS price FROM paid GROUP BY ALL
), links AS (
    SELECT b.top_category_id, b.month_start, count(*) AS matched, exp(avg(ln(b.price / a.price))) AS link
    FROM monthly b JOIN monthly a ON a.top_category_id = b.top_category_id AND a.product_id = b.product_id
     AND a.month_start + INTERVAL 1 MONTH = b.month_start GROUP BY ALL
), months AS (
    SELECT top_category_id, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM monthly GROUP BY top_category_id
)
SELECT m.top_category_id, m.month_start, coalesce(matched, 0) AS matched, link,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY m.top_category_id ORDER BY m.month_start) AS price_index
FROM months m LEFT JOIN links l ON m.top_category_id = l.top_category_id AND m.month_start = l.month_start
"""


def chained_index(prices: DataFrame, group: str, item: str, month: str) -> DataFrame:
    """A monthly index per group from the prices of its items: 100 at first, then moved by the items sold in both months.

    `prices` has one `price` above 0 per item and month. Months without items that were also sold the
    month before leave the index as it is.
    """
    before = Window.partitionBy(group, item).orderBy(month)
    followed = F.lag(month).over(before) == F.add_months(month, -1)
    ratio = F.when(followed, F.log(F.col("price") / F.lag("price").over(before)))
    links = prices.select(group, month, ratio.alias("ratio")).groupBy(group, month).agg(
        F.count("ratio").alias("matched"), F.exp(F.avg("ratio")).alias("link")
    )
    span = F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
    months = links.groupBy(group).agg(span.alias("months")).select(group, F.explode("months").alias(month))
    chain = Window.partitionBy(group).orderBy(month)
    every = months.join(links, [group, month], "left").withColumn("matched", F.coalesce("matched", F.lit(0)))
    return every.withColumn("price_index", 100 * F.product(F.coalesce("link", F.lit(1.0))).over(chain))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index of paid prices per top category, over products sold in neighbouring months."""
    price = F.col("unit_price") * (1 - F.coalesce("discount", F.lit(0.0)))
    lines = load(spark, tables_dir, "receipt_lines").where("qty > 0").where(price > 0).distinct()
    receipts = paid_receipts(load(spark, tables_dir, "receipts"))
    receipts = receipts.select("receipt_id", F.trunc(F.to_date("created_time"), "month").alias("month_start"))
    tree = category_tree(load(spark, tables_dir, "categories")).where("top_category_id IS NOT NULL").select("category_id", "top_category_id")
    products = load(spark, tables_dir, "products").select("product_id", "category_id").join(F.broadcast(tree), "category_id")
    sold = lines.select("receipt_id", "product_id", "qty", price.alias("price")).join(receipts, "receipt_id").join(products, "product_id")
    monthly = sold.groupBy("top_category_id", "product_id", "month_start").agg(
        (F.sum(F.col("qty") * F.col("price")) / F.sum("qty")).alias("price")
    )
    return chained_index(monthly, "top_category_id", "product_id", "month_start")
