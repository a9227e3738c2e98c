"""Join helpers that treat NULL keys as a group of their own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal or both-NULL keys, keeping one copy of each key column.

    Spark plans `<=>` as an ordinary equi-join key, so this shuffles (or
    broadcasts, when the right side is known to be small) like any other join.
    """
    keys = list(keys)
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, nk in renamed.items():
        r = r.withColumnRenamed(k, nk)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "rightouter"):
        for k in keys:
            out = out.withColumn(k, F.col(renamed[k]))
    elif how in ("full", "outer", "full_outer", "fullouter"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(renamed[k])))
    return out.drop(*renamed.values())


def attach_scalars(df: DataFrame, scalars: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row of `df`.

    The one-row side is broadcast, so `df` is neither shuffled nor sent to a
    single task; its size is bounded by construction.
    """
    key = "__scalar_key"
    return df.withColumn(key, F.lit(0)).join(F.broadcast(scalars.withColumn(key, F.lit(0))), key, how).drop(key)
