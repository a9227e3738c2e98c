"""Distributed order statistics: positions, midranks and exact quantiles.

A window over all rows of a group sends the whole group to one task, which fails
when one group (a hot user, a popular behaviour) holds a large share of the data.
Here rows are first reduced to one count per distinct value. The distinct values of
each group are cut into buckets on approximate quantile edges, a cumulative count
runs inside each bucket, and a small table of bucket offsets makes it global. The
result is exact whatever the edges are; the edges only balance the work.

The per-value counts are checkpointed: every later step reads them several times,
and recomputing the scan and aggregation behind them for each read would multiply
both the work and the size of the query plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import join_on
from shoplens.session import materialize

_BUCKETS = 64
_G = "_grp"


def _group_cols(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def _bucketed_counts(counts: DataFrame, value: str, by: list[str], buckets: int):
    fracs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), fracs, 10000).alias("_edges")
    )
    b = join_on(counts, edges, by).withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e <= F.col(value).cast("double")))
    ).drop("_edges")
    btot = b.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_btot"))
    w = Window.partitionBy(*by).orderBy("_bucket")
    offsets = btot.select(
        *by,
        "_bucket",
        "_btot",
        F.coalesce(F.sum("_btot").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_boff"
        ),
        F.sum("_btot").over(Window.partitionBy(*by)).alias("_n"),
    )
    return b, offsets


def cumulative_by_value(
    df: DataFrame, value: str, sums: Mapping[str, Column], by: Sequence[str] = (), buckets: int = _BUCKETS
) -> DataFrame:
    """Per group and distinct non-null value: each aggregate in `sums`, its running
    total over smaller values (`<name>_below`) and its group total (`<name>_total`).

    The input may be raw rows or already counted rows; the aggregates decide.
    """
    df, keys = _group_cols(df, by)
    names = list(sums)
    agg = materialize(
        df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*[c.alias(n) for n, c in sums.items()])
    )
    fracs = [i / buckets for i in range(1, buckets)]
    edges = agg.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), fracs, 10000).alias("_edges")
    )
    b = join_on(agg, edges, keys).withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e <= F.col(value).cast("double")))
    ).drop("_edges")
    btot = b.groupBy(*keys, "_bucket").agg(*[F.sum(n).alias(f"_bt_{n}") for n in names])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wg = Window.partitionBy(*keys)
    offsets = btot.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{n}").over(wb), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_bt_{n}").over(wg).alias(f"{n}_total") for n in names],
    )
    inner = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = join_on(b, offsets, keys + ["_bucket"]).select(
        *keys,
        value,
        *names,
        *[(F.col(f"_off_{n}") + F.coalesce(F.sum(n).over(inner), F.lit(0))).alias(f"{n}_below") for n in names],
        *[f"{n}_total" for n in names],
    )
    return out if by else out.drop(_G)


def value_positions(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One row per group and distinct non-null value.

    Columns: the `by` columns, `value`, `cnt` (rows with that value, or the sum of
    `weight` when the input is already counted), `below` (rows of the group with a
    smaller value) and `n` (rows in the group).
    """
    w = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return cumulative_by_value(df, value, {"cnt": w}, by).withColumnsRenamed(
        {"cnt_below": "below", "cnt_total": "n"}
    )


def midranks(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """value_positions plus `rank`, the mean 1-based position of tied values."""
    pos = value_positions(df, value, by, weight)
    return pos.withColumn("rank", F.col("below") + (F.col("cnt") + 1) / 2.0)


def exact_quantiles(
    df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (), buckets: int = _BUCKETS
) -> DataFrame:
    """Exact quantiles per group, linearly interpolated between order statistics.

    The q-quantile of n sorted values is v[lo] + (h - lo)(v[hi] - v[lo]) with
    h = (n - 1)q, lo = floor(h), hi = ceil(h) (0-based). Returns the `by` columns,
    `n` and one double column per entry of `probs`; groups without values are absent.
    """
    df, keys = _group_cols(df, by)
    counts = materialize(
        df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    )
    b, offsets = _bucketed_counts(counts, value, keys, buckets)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    pos = join_on(b, offsets.select(*keys, "_bucket", "_boff"), keys + ["_bucket"]).select(
        *keys,
        "_bucket",
        F.col(value).cast("double").alias("_v"),
        "_cnt",
        (F.col("_boff") + F.coalesce(F.sum("_cnt").over(inner), F.lit(0))).alias("_below"),
    )
    qs = F.array(*[F.struct(F.lit(k).alias("_q"), F.lit(float(p)).alias("_p")) for k, p in probs.items()])
    h = (F.col("_n") - 1) * F.col("_t._p")
    targets = (
        offsets.select(*keys, "_n")
        .distinct()
        .select(*keys, "_n", F.explode(qs).alias("_t"))
        .select(
            *keys,
            "_n",
            F.col("_t._q").alias("_q"),
            (h - F.floor(h)).alias("_frac"),
            F.explode(F.array(F.floor(h).cast("long"), F.ceil(h).cast("long"))).alias("_k"),
        )
        .distinct()
    )
    located = join_on(targets, offsets.select(*keys, "_bucket", "_boff", "_btot"), keys).where(
        (F.col("_boff") <= F.col("_k")) & (F.col("_k") < F.col("_boff") + F.col("_btot"))
    )
    picked = join_on(located.drop("_boff", "_btot"), pos, keys + ["_bucket"]).where(
        (F.col("_below") <= F.col("_k")) & (F.col("_k") < F.col("_below") + F.col("_cnt"))
    )
    per_q = picked.groupBy(*keys, "_n", "_q").agg(
        F.min("_v").alias("_vlo"), F.max("_v").alias("_vhi"), F.first("_frac").alias("_frac")
    )
    out = per_q.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[
            F.first(
                F.when(F.col("_q") == k, F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))),
                ignorenulls=True,
            ).alias(k)
            for k in probs
        ],
    )
    return out if by else out.drop(_G)
