"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters. bytes.split()
# without an argument splits at the same six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows up to which a small lookup table is broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def row_key() -> Column:
    """A hash of doc_id and text, by which passes over the documents know a row again."""
    return F.xxhash64("doc_id", "text")


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash that puts rows in the same pseudo-random order on every run."""
    return F.xxhash64(F.lit(seed), *cols)


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Add the columns of `lookup` to `rows` where all keys are equal, or both null.

    `lookup` must be materialized: its rows are counted, and only a table of at most
    BROADCAST_ROWS is broadcast. Key columns are kept once, from `rows`.
    """
    if lookup.count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    other = lookup.withColumnsRenamed({k: f"__lookup_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"__lookup_{k}"))
    return rows.join(other, on, how).drop(*[f"__lookup_{k}" for k in keys])
