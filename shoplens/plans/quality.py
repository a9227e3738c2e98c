"""Data-quality jobs over the raw shop tables: column profiles and orphaned references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import is_blank
from shoplens.operators.joins import attach_scalars
from shoplens.sources.tables import RAW_TABLES, SCHEMAS, load


def profile_columns(df: DataFrame, table: str, approx: bool = False) -> DataFrame:
    """rows, nulls, NaNs, blanks and distinct values for every column, in one aggregation.

    Exact distinct counts of several columns make Spark expand the rows once per
    column; `approx=True` uses HyperLogLog++ sketches (1% standard error) instead.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nulls|{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nans|{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nans|{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"blanks|{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"blanks|{f.name}"))
        distinct = F.approx_count_distinct(c, 0.01) if approx else F.count_distinct(c)
        aggs.append(distinct.alias(f"distinct|{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                *[F.col(f"`{k}|{f.name}`").cast("long").alias(k) for k in ("nulls", "nans", "blanks", "distinct")],
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.explode(rows).alias("p")).select("p.*")


def _profile_all(spark: SparkSession, tables_dir: str, approx: bool) -> DataFrame:
    parts = [profile_columns(load(spark, tables_dir, t), t, approx) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)



def _profile_sql(table: str, column: str, dtype: T.DataType) -> str:
    c = f'"{column}"'
    nans = f"count(*) FILTER (WHERE isnan({c}))" if isinstance(dtype, (T.DoubleType, T.FloatType)) else "0"
    blanks = (
        f"count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
        if isinstance(dtype, T.StringType)
        else "0"
    )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f'{nans} AS nans, {blanks} AS blanks, count(DISTINCT {c}) AS "distinct" FROM {table}'
    )


# The column profile of every raw table in DuckDB SQL, one SELECT per column.
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, f.name, f.dataType) for t in RAW_TABLES for f in SCHEMAS[t].fields
)


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every column of every raw table."""
    return _profile_all(spark, tables_dir, approx=False)


def approx_data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every raw column with sketched distinct counts, for very large tables."""
    return _profile_all(spark, tables_dir, approx=True)


# (relation, child table, child key, parent table, parent key)
RELATIONS = [
    ("behavior_user", "behavior_log", "user_id", "shoppers", "user_id"),
    ("behavior_product", "behavior_log", "product_id", "products", "product_id"),
    ("product_category", "products", "category_id", "categories", "category_id"),
    ("receipt_user", "receipts", "user_id", "shoppers", "user_id"),
    ("line_receipt", "receipt_lines", "receipt_id", "receipts", "receipt_id"),
    ("line_product", "receipt_lines", "product_id", "products", "product_id"),
    ("exposure_user", "ab_exposures", "user_id", "shoppers", "user_id"),
    ("survey_user", "survey_answers", "user_id", "shoppers", "user_id"),
]


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """refs, orphan rows and orphan keys of one child-to-parent reference.

    The child is first reduced to one row per key (map-side combined), so a hot
    key such as a crawler account never lands in one join task.
    """
    per_key = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    orphans = per_key.join(parents, "_key", "left_anti")
    refs = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("refs"))
    orph = orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys")
    )
    return attach_scalars(refs, orph).select(
        F.lit(relation).alias("relation"), "refs", "orphan_rows", "orphan_keys"
    )



# Orphaned references per relation in DuckDB SQL, for checking the Spark job.
REFERENTIAL_ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS relation, count(c.{key}) AS refs,
           count(c.{key}) FILTER (WHERE p.{pkey} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (WHERE p.{pkey} IS NULL) AS orphan_keys
    FROM {child} c LEFT JOIN (SELECT DISTINCT {pkey} FROM {parent}) p ON c.{key} = p.{pkey}
    """
    for name, child, key, parent, pkey in [
        ("behavior_user", "behavior_log", "user_id", "shoppers", "user_id"),
        ("behavior_product", "behavior_log", "product_id", "products", "product_id"),
        ("product_category", "products", "category_id", "categories", "category_id"),
        ("receipt_user", "receipts", "user_id", "shoppers", "user_id"),
        ("line_receipt", "receipt_lines", "receipt_id", "receipts", "receipt_id"),
        ("line_product", "receipt_lines", "product_id", "products", "product_id"),
        ("exposure_user", "ab_exposures", "user_id", "shoppers", "user_id"),
        ("survey_user", "survey_answers", "user_id", "shoppers", "user_id"),
    ]
)


def referential_orphans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        orphan_counts(load(spark, tables_dir, c), ck, load(spark, tables_dir, p), pk, name)
        for name, c, ck, p, pk in RELATIONS
    ]
    return reduce(DataFrame.unionByName, parts)
