"""Readers and writers for the shop's raw tables.

Every raw table is read with a declared schema, so a change upstream fails loudly
instead of silently re-typing a column, and Parquet scans get column pruning and
filter pushdown from the plans built on top of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", _L), ("parent_id", _L), ("level", _I), ("name", _S), ("active", _B)),
    "shoppers": _schema(
        ("user_id", _L), ("nickname", _S), ("gender", _S), ("birth_year", _I), ("city", _S),
        ("signup_time", _TS), ("member_level", _S), ("annual_income", _D), ("email", _S), ("churned", _I),
    ),
    "products": _schema(
        ("product_id", _L), ("category_id", _L), ("title", _S), ("brand", _S), ("price_text", _S),
        ("weight_g", _D), ("rating", _D), ("launch_date", _DT), ("on_shelf", _B),
    ),
    "behavior_log": _schema(
        ("log_id", _L), ("user_id", _L), ("product_id", _L), ("category_id", _L), ("behavior", _S),
        ("event_time", _TS), ("ingest_time", _TS), ("device", _S), ("dwell_seconds", _D), ("referrer", _S),
    ),
    "receipts": _schema(
        ("receipt_id", _L), ("user_id", _L), ("status", _S), ("created_time", _TS), ("updated_time", _TS),
        ("pay_channel", _S), ("paid_amount", _D), ("shipping_fee", _D), ("coupon_code", _S),
    ),
    "receipt_lines": _schema(
        ("receipt_id", _L), ("line_no", _I), ("product_id", _L), ("qty", _I), ("unit_price", _D), ("discount", _D),
    ),
    "ab_exposures": _schema(
        ("exposure_id", _L), ("user_id", _L), ("experiment", _S), ("variant", _S), ("exposed_time", _TS),
        ("platform", _S), ("converted", _B), ("revenue", _D), ("minutes_on_site", _D),
    ),
    "survey_answers": _schema(
        ("response_id", _L), ("user_id", _L), ("submitted_time", _TS), ("channel", _S), ("satisfaction", _I),
        ("rating_service", _I), ("rating_product", _I), ("nps", _I), ("age_text", _S), ("income_band", _S),
        ("comment", _S),
    ),
    "shopper_updates": _schema(
        ("change_id", _L), ("user_id", _L), ("op", _S), ("changed_time", _TS), ("city", _S),
        ("member_level", _S), ("annual_income", _D), ("email", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw shop table from `<tables_dir>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None, **options
) -> DataFrame:
    """Read Parquet, CSV or JSON. Text formats keep malformed records in `_corrupt_record`."""
    reader = spark.read.format(fmt).options(**options)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
        if schema is not None:
            schema = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", _S, True)])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), mode: str = "error") -> None:
    """Save a table, optionally partitioned so readers can prune partitions."""
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Save `df` as a new table at `path`, where nothing may be yet, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
