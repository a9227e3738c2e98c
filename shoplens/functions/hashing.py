"""Deterministic, partition-independent row assignment by hashing an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: str | Column, seed: int | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the key's decimal text and the seed, so a row lands in the
    same split or fold whatever the order or partitioning of its table.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)
