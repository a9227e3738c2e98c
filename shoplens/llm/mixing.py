"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words that a mix takes are counted in blocks of equal size. The sources get their
numbers of blocks by highest quotients. Each source's documents are dealt by a seeded
hash into cells of similar size, the source's blocks are apportioned to its cells in the
same way, and each cell takes its blocks from the front of its seeded order, starting
over when it has given all its words once.

Only counts per source and cell reach Spark's driver; a hot source gets more cells, not
larger ones.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import lookup_join, read_table, seeded_hash, word_count
from shoplens.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 64
CELL_DOCS = 4096
# Cells in all; beyond CELL_DOCS * MAX_CELLS documents the cells grow instead.
MAX_CELLS = 65_536
SEED = 17


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """Shares of `total` by weight, none above `cap` times its size; excess is shared anew by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= cap * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = cap * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def sainte_lague(seats: int, votes: Sequence[float]) -> list[int]:
    """Whole seats for each party by highest quotients votes / (2 * seats so far + 1).

    Every party surely gets all but its last few seats, so those are given at once and
    only the rest goes through the queue of quotients. Ties go to the earlier party.
    """
    total = sum(votes)
    if not total or seats <= 0:
        return [0] * len(votes)
    # Less a margin of one seat in all and half a seat a party, no party exceeds its final number.
    sure = max(0.0, seats - len(votes) / 2 - 1)
    out = [max(0, int(v / total * sure - 0.5)) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, out, strict=True)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = queue[0]
        out[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * out[i] + 1), i))
    return out


def _cell() -> Column:
    return F.pmod(F.xxhash64("place"), "cells")


def mix_plan(docs: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """How many words a mix takes of each document, and the quotas of the cells.

    Sources are ordered by code point, null last, and weigh 5, 2, 1 in turn. They share
    150% of all words; none takes more than twice what it has. Returns a row for each
    row of `docs` (doc_id, source, cell, place, size, before: words of the cell ahead of
    it, ...) and a row for each cell (source, cell, source_size, target, laps: how often
    it is taken whole, rest: words taken in the last, partial lap). A document without
    words gives none. Repeated rows are documents of their own; one may straddle a
    quota, so that only a part of its words is taken.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.source_size for r in sources]
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]
    targets = capped_targets(sizes, weights, MIX_SHARE * sum(sizes), MAX_REPEATS)
    blocks = sainte_lague(round(sum(targets) / BLOCK_WORDS), targets)

    cell_docs = max(CELL_DOCS, sum(r.n for r in sources) // MAX_CELLS)
    shares = [
        (r.source, r.source_size, t, b, -(-r.n // cell_docs)) for r, t, b in zip(sources, targets, blocks, strict=True)
    ]
    by_source = spark.createDataFrame(
        shares, "source string, source_size long, target double, blocks long, cells long"
    )
    rows = lookup_join(rows, by_source.select("source", "cells"), ["source"])
    rows = rows.withColumn("place", seeded_hash(seed, "doc_id")).select(
        "doc_id", "source", "size", "place", _cell().alias("cell")
    )

    cell_sizes = defaultdict(list)
    for c in rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")).collect():
        cell_sizes[c.source].append((c.cell, c.cell_size))
    quotas = []
    for source, source_size, target, n_blocks, n_cells in shares:
        own = sorted(cell_sizes[source])
        for (cell, size), b in zip(own, sainte_lague(n_blocks, [s for _, s in own]), strict=True):
            words = min(b * BLOCK_WORDS, int(MAX_REPEATS * size))
            laps, rest = divmod(words, size) if size else (0, 0)
            quotas.append((source, n_cells, cell, source_size, target, laps, rest))
    quotas = spark.createDataFrame(
        quotas, "source string, cells long, cell long, source_size long, target double, laps long, rest long"
    )
    order = Window.partitionBy("source", "cell").orderBy("place", "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return rows.withColumn("before", before), quotas


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The words that the mix takes of every document, repeats counted; see `mix_plan`."""
    rows, quotas = mix_plan(docs, seed)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return lookup_join(rows, quotas, ["source", "cell"]).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("laps") + rest).alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as the mix takes it.

    The one document at the edge of a cell's quota is taken whole if at least half of it
    lies within. The texts stay where they are: each cell's edge, a place in the seeded
    order, is looked up from a small table. Documents without words go along with their
    neighbours in that order.
    """
    rows, quotas = mix_plan(docs, seed)
    inside = lookup_join(rows, quotas, ["source", "cell"]).where(F.col("before") + F.col("size") / 2 < F.col("rest"))
    edges = materialize(inside.groupBy("source", "cell").agg(F.max("place").alias("edge")))
    quotas = materialize(lookup_join(quotas, edges, ["source", "cell"], "left").select("source", "cells", "cell", "laps", "edge"))

    placed = docs.select(F.struct("*").alias("doc"), "source", seeded_hash(seed, "doc_id").alias("place"))
    placed = lookup_join(placed, materialize(quotas.select("source", "cells").distinct()), ["source"])
    placed = lookup_join(placed.withColumn("cell", _cell()).drop("cells"), quotas.drop("cells"), ["source", "cell"])
    times = F.col("laps") + F.coalesce((F.col("place") <= F.col("edge")).cast("int"), F.lit(0))
    return placed.select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")


def mix_documents_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document for a mix of sources at set weights."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")
