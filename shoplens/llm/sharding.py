"""Sharding by a k-d tree over the documents' metadata.

The corpus is split again and again at the weighted median of its widest metadata
dimension (source, language or text size) until every leaf holds its share of the bytes.
Medians come from histograms that Spark sums up, so only a bounded number of bucket
totals reaches its driver. Equal texts share their coordinates and stay in one shard. The
few heavy groups of copies are placed first, each where most room is; the tree then fills
the room they leave. Only a group that is larger than a shard is cut.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import lookup_join, read_table
from shoplens.session import materialize

N_SHARDS = 16
DIMENSIONS = ("by_source", "by_lang", "by_size")

# A coordinate has 12 bits for the value and 12 bits of a hash that orders equal values.
HALF_BITS = 12
HALF = 1 << HALF_BITS

# Sizes count as equally wide as names when they are taken by the octave.
OCTAVE = HALF // 32

# Groups of copies with more than this part of a shard's bytes or rows are heavy.
HEAVY_SHARE = 1 / 64
# Documents numbered in one window.
NUMBERED_DOCS = 8192


@dataclass
class Node:
    """A part of the corpus for `shards` shards from `first` on; split at `cut` of `dim`."""

    first: int
    shards: int
    dim: str = ""
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return self.low.leaves() + self.high.leaves() if self.low else [self]

    def column(self) -> Column:
        """The first shard of the leaf that holds a row's coordinates."""
        if not self.low:
            return F.lit(self.first)
        return F.when(F.col(self.dim) < self.cut, self.low.column()).otherwise(self.high.column())


def _weighted_cut(histogram: dict[int, int], goal: float) -> tuple[int, int]:
    """The bucket in which the running weight reaches `goal`, and the weight before it."""
    before = 0
    for bucket in sorted(histogram):
        if before + histogram[bucket] >= goal:
            return bucket, before
        before += histogram[bucket]
    return max(histogram), before - histogram[max(histogram)]


def _width(dim: str, histogram: dict[int, int]) -> float:
    """The entropy of a dimension's values, weighted by bytes."""
    weights: dict[int, int] = {}
    for bucket, n in histogram.items():
        value = bucket // OCTAVE if dim == "by_size" else bucket
        weights[value] = weights.get(value, 0) + n
    total = sum(weights.values())
    return -sum(n / total * math.log(n / total) for n in weights.values())


def build_tree(points: DataFrame, room: list[float]) -> Node:
    """The tree of splits for `points` (the DIMENSIONS as integers of 24 bits, and `bytes`).

    Shards get bytes in proportion to their `room`.
    """
    root = Node(0, len(room))
    while open_ := [n for n in root.leaves() if n.shards > 1]:
        placed = points.withColumn("node", root.column()).where(F.col("node").isin([n.first for n in open_]))
        dims = F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("at")) for d in DIMENSIONS]))
        coarse = placed.select("node", "bytes", dims.alias("x")).groupBy("node", "x.dim", F.shiftright("x.at", HALF_BITS).alias("bucket"))
        seen: dict[int, dict[str, dict[int, int]]] = {}
        for r in coarse.agg(F.sum("bytes").alias("bytes")).collect():
            seen.setdefault(r.node, {}).setdefault(r.dim, {})[r.bucket] = r.bytes
        goals = {}
        for n in open_:
            if n.first not in seen:  # no rows: any split will do
                n.dim, n.cut = DIMENSIONS[0], 0
                continue
            n.dim = max(DIMENSIONS, key=lambda d: _width(d, seen[n.first][d]))
            histogram = seen[n.first][n.dim]
            own = room[n.first : n.first + n.shards]
            goal = sum(histogram.values()) * sum(own[: n.shards // 2]) / max(sum(own), 1)
            bucket, before = _weighted_cut(histogram, goal)
            n.cut, goals[n.first] = bucket * HALF, goal - before
        # The hash bits within each node's median bucket give the exact place of its cut.
        here = F.lit(False)
        at = F.lit(0)
        for n in open_:
            if n.first in goals:
                inside = (F.col("node") == n.first) & (F.shiftright(n.dim, HALF_BITS) == n.cut // HALF)
                here = here | inside
                at = F.when(inside, F.col(n.dim) % HALF).otherwise(at)
        fine: dict[int, dict[int, int]] = {}
        for r in placed.where(here).groupBy("node", at.alias("bucket")).agg(F.sum("bytes").alias("bytes")).collect():
            fine.setdefault(r.node, {})[r.bucket] = r.bytes
        for n in open_:
            if n.first in goals:
                bucket, before = _weighted_cut(fine[n.first], goals[n.first])
                nearer = goals[n.first] - before > fine[n.first][bucket] / 2
                n.cut += bucket + nearer
            half = n.shards // 2
            n.low, n.high = Node(n.first, half), Node(n.first + half, n.shards - half)
    return root


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add `name`: gapless numbers from 0 within each `group`, without gathering a group in one task.

    Each group is dealt by a hash of `order` into chunks; rows are numbered in their chunk,
    from the number of rows in the chunks before it.
    """
    chunks = F.lit(rows.count() // NUMBERED_DOCS + 1)
    rows = rows.withColumn("__chunk", F.pmod(F.xxhash64(*order), chunks))
    counts = rows.groupBy(group, "__chunk").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(counts.select(group, "__chunk", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(group, "__chunk").orderBy(*order)) - 1
    numbered = lookup_join(rows.withColumn(name, place), starts, [group, "__chunk"])
    return numbered.withColumn(name, F.col(name) + F.col("__start")).drop("__chunk", "__start")


def place_heavy_groups(groups: list[tuple[int, int, int]], n_shards: int, share: float) -> tuple[dict[int, list[int]], list[float]]:
    """The shards of each group (key, bytes, rows), and the room that every shard has left of its `share`.

    The largest come first, each into the emptiest shard. A group larger than a share is cut
    into equal parts that fit.
    """
    room = [share] * n_shards
    parts = [(size / k, key) for key, size, n in groups for k in [min(n, math.ceil(size / share))] for _ in range(k)]
    placed: dict[int, list[int]] = {}
    for size, key in sorted(parts, reverse=True):
        shard = max(range(n_shards), key=lambda i: (room[i], -i))
        room[shard] -= size
        placed.setdefault(key, []).append(shard)
    return placed, [max(r, 0.0) for r in room]


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Put every document into one of `n_shards` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1; a null text counts as empty. Null
    sources and languages are values of their own. Repeated rows count as copies, and all
    copies of a text share a shard unless they are larger than one. An empty table gives no rows.
    Returns doc_id, size, text_crc32, shard and slot, the row's number within its shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("copies"), "source", "lang",
        )
    )
    n_bytes, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = max(n_bytes / n_shards, 1.0)
    groups = rows.groupBy("copies").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("source").alias("first_source"), F.min("lang").alias("first_lang")
    )
    is_heavy = (F.col("bytes") > share * HEAVY_SHARE) | (F.col("n") > max(n_rows / n_shards * HEAVY_SHARE, 1))
    groups = materialize(groups.withColumn("heavy", is_heavy).where("heavy or n > 1"))
    # At most 2 * n_shards / HEAVY_SHARE groups are heavy.
    heavy = [(r.copies, r.bytes, r.n) for r in groups.where("heavy").select("copies", "bytes", "n").collect()]
    placed, room = place_heavy_groups(heavy, n_shards, share)
    shards = F.broadcast(docs.sparkSession.createDataFrame(list(placed.items()), "copies long, shards array<int>"))
    part = F.pmod(F.xxhash64("doc_id"), F.size("shards")).cast("int")
    in_groups = rows.join(shards, "copies").select("doc_id", "size", "text_crc32", F.get("shards", part).alias("shard"))

    # All copies take the first source and language among them.
    light = rows.join(shards, "copies", "left_anti").join(groups.select("copies", "n", "first_source", "first_lang"), "copies", "left")
    source, lang = (F.when(F.col("n").isNull(), F.col(c)).otherwise(F.col(f"first_{c}")) for c in ("source", "lang"))
    tie = F.pmod(F.xxhash64("copies", F.lit(1)), F.lit(HALF))
    spread = {
        "by_source": F.pmod(F.xxhash64(source), F.lit(HALF)),
        "by_lang": F.pmod(F.xxhash64(lang), F.lit(HALF)),
        "by_size": F.least(F.floor(F.log2("size") * OCTAVE), F.lit(HALF - 1)),
    }
    points = materialize(
        light.select("doc_id", "size", "text_crc32", *[(c * HALF + tie).cast("int").alias(n) for n, c in spread.items()])
    )
    tree = build_tree(points.withColumnRenamed("size", "bytes"), room)
    sharded = points.select("doc_id", "size", "text_crc32", tree.column().alias("shard")).unionByName(in_groups)
    return number_rows(sharded, "shard", ["doc_id", "text_crc32", "size"], "slot")


def shard_corpus_evenly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, for shards of nearly equal bytes."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
