"""Products that sell together with what a shopper already bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.common import CURRENT_RECEIPTS_CTE, paid_receipts
from shoplens.session import materialize
from shoplens.sources.tables import load

TOP = 10
SCORE_DIGITS = 9
# Shoppers with more products get all their scores summed. More work, the same result.
FEW_PRODUCTS = 128
# The part of a needed score that similarities too low to be looked at may add. With a larger
# part fewer similarities are read, but more products have to be summed over everything bought.
UNREAD_SHARE = 0.5

# Recommendations in DuckDB SQL, for checking the Spark job.
RECOMMEND_PRODUCTS_SQL = "WITH " + CURRENT_RECEIPTS_CTE + """
, items AS (
    SELECT DISTINCT l.receipt_id, l.product_id, cur.user_id FROM receipt_lines l JOIN cur ON l.receipt_id = cur.receipt_id
    WHERE l.qty > 0 AND cur.status IN ('paid', 'shipped', 'completed')
), n AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), alike AS (
    SELECT a.product_id AS p, b.product_id AS q, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS s
    FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
    JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id GROUP BY ALL
), bought AS (SELECT DISTINCT user_id, product_id FROM items
), scores AS (
    SELECT user_id, q AS product_id, round(sum(s), 9) AS score FROM bought JOIN alike ON p = product_id
    WHERE (user_id, q) NOT IN (SELECT (user_id, product_id) FROM bought) GROUP BY user_id, q
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def product_similarity(items: DataFrame) -> DataFrame:
    """Cosine similarity s of the products p and q, both ways, from the receipts (receipt_id, product_id) that hold them.

    All pairs of one receipt are counted, so receipts should be baskets of people.
    """
    n = items.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (items.select("receipt_id", F.col("product_id").alias(x)) for x in ("p", "q"))
    both = a.join(b, "receipt_id").where("p < q").groupBy("p", "q").agg(F.count("*").alias("both"))
    for x in ("p", "q"):
        both = both.join(n.withColumnsRenamed({"product_id": x, "n": f"n_{x}"}), x)
    similar = both.select("p", "q", (F.col("both") / F.sqrt(F.col("n_p") * F.col("n_q"))).alias("s"))
    return similar.union(similar.select("q", "p", "s"))


def _level(similarity: Column) -> Column:
    """Similarities fall into levels, each half as high as the one before."""
    return F.floor(-F.log2(similarity)).cast("int")


def _best(scores: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))


def recommend(bought: DataFrame, similar: DataFrame) -> DataFrame:
    """The TOP products by summed similarity to what each user bought, without what they bought.

    `bought` holds distinct (user_id, product_id). A popular product has a similarity to nearly
    all others, but few of them can matter. The most similar products alone give a score that a
    user's recommendations reach at least. Each product that the user bought gets a share of it,
    larger for products with many similar ones, and similarities below UNREAD_SHARE of that are
    not read. What the others add up to shows which products can still reach the score.
    """
    bought, similar = materialize(bought), materialize(similar.withColumn("level", _level(F.col("s"))))

    def new(scores: DataFrame) -> DataFrame:
        return scores.join(bought, ["user_id", "product_id"], "left_anti")

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy("user_id", F.col("q").alias("product_id")).agg(F.sum("s").alias("score"))

    # What is similar to nothing adds to no score.
    weights = similar.groupBy("p").agg(F.sqrt(F.count("*")).alias("weight"))
    of = materialize(bought.withColumnRenamed("product_id", "p").join(weights, "p"))
    nearest = similar.withColumn("place", F.row_number().over(Window.partitionBy("p").orderBy(F.desc("s"), "q"))).where(F.col("place") <= TOP)
    sure = new(summed(of.join(nearest, "p")))
    sure = sure.withColumn("place", _best(sure)).where(F.col("place") == TOP).select("user_id", F.col("score").alias("sure"))
    users = of.groupBy("user_id").agg(F.count("*").alias("products"), F.sum("weight").alias("weights")).join(sure, "user_id", "left")
    # Scores that are equal when rounded must not fall below the bound.
    bound = F.col("sure") - 2 * 10.0**-SCORE_DIGITS
    users = users.select("user_id", "weights", F.when((F.col("products") <= FEW_PRODUCTS) & (bound > 0), bound).alias("bound"))

    lowest = similar.agg(F.max("level")).first()[0] or 0
    reach = of.join(users, "user_id").withColumn("share", F.col("weight") / F.col("weights"))
    reach = reach.withColumn("least", UNREAD_SHARE * F.col("bound") * F.col("share"))
    levels = F.sequence(F.lit(0), F.least(F.coalesce(_level(F.col("least")), F.lit(lowest)), F.lit(lowest)))
    reach = reach.select("user_id", "p", "bound", "share", "least", F.explode(levels).alias("level"))
    parts = reach.join(similar, ["p", "level"]).where("least IS NULL OR s >= least")
    read = parts.groupBy("user_id", F.col("q").alias("product_id")).agg(
        F.sum("s").alias("score"), F.sum("share").alias("share"), F.max("bound").alias("bound")
    )
    most = F.col("score") + UNREAD_SHARE * F.col("bound") * (1 - F.col("share"))
    read = materialize(new(read.where(F.col("bound").isNull() | (most >= F.col("bound")))))
    # What can reach the bound is summed over everything that its user bought.
    candidates = read.where("bound IS NOT NULL").select("user_id", F.col("product_id").alias("q"))
    whole = summed(candidates.join(of, "user_id").join(similar, ["p", "q"]))
    scores = read.where("bound IS NULL").select("user_id", "product_id", "score").union(whole)
    scores = scores.withColumn("score", F.round("score", SCORE_DIGITS)).where("score > 0")
    ranked = scores.withColumn("rank", _best(scores)).where(F.col("rank") <= TOP)
    return ranked.select("user_id", "rank", "product_id", "score")


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten new products for each buying shopper, best first."""
    lines = load(spark, tables_dir, "receipt_lines").where("qty > 0").select("receipt_id", "product_id").distinct()
    receipts = paid_receipts(load(spark, tables_dir, "receipts")).select("receipt_id", "user_id")
    items = materialize(lines.where("product_id IS NOT NULL").join(receipts, "receipt_id"))
    return recommend(items.select("user_id", "product_id").distinct(), product_similarity(items))
