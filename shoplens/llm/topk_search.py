"""Exact top-k search by inner product on a bit-sliced index.

Vectors are dealt into blocks. In a block, every attribute is quantised and stored as
bitmaps, one for each binary place, with a bit for each vector. A query's scores for the
whole block are then a sum of bitmaps, weighted by the query's own binary digits and added
with bitwise carry-save adders. The k-th highest sum is read off from the highest place
down; rows that the quantisation leaves in doubt are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read_table
from shoplens.session import materialize

TOP_K = 5
SCALE = 256
QUERY_STEP = 50
SLICE_BITS = 5
BLOCK_VECTORS = 16_384
QUERIES_AT_ONCE = 4096


class BitSlicedBlock:
    """Bitmaps of the quantised attributes of up to some thousand integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dims = vectors.shape
        self.low = int(vectors.min())
        self.shift = max(0, (int(vectors.max()) - self.low).bit_length() - SLICE_BITS)
        quantised = (vectors - self.low) >> self.shift
        words = -(-n // 64)
        bits = np.zeros((dims, SLICE_BITS, words * 64), np.uint8)
        for j in range(SLICE_BITS):
            bits[:, j, :n] = ((quantised >> j) & 1).T
        self.slices = np.packbits(bits, axis=-1, bitorder="little").view("<u8")
        self.all = self._bitmap(np.arange(n), words)

    @staticmethod
    def _bitmap(rows: np.ndarray, words: int) -> np.ndarray:
        bits = np.zeros(words * 64, np.uint8)
        bits[rows] = 1
        return np.packbits(bits, bitorder="little").view("<u8")

    def weighted_sum(self, query: np.ndarray) -> list[np.ndarray]:
        """The places of sum(|q| * u), lowest first, where u is the quantised attribute, or its complement if q < 0."""
        columns: list[list[np.ndarray]] = []
        weight = np.abs(query)
        negative = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]
        for place in range(int(weight.max(initial=0)).bit_length()):
            dims = np.flatnonzero((weight >> place) & 1)
            if len(dims):
                for j in range(SLICE_BITS):
                    while len(columns) <= place + j:
                        columns.append([])
                    columns[place + j].append(self.slices[dims, j] ^ negative[dims])
        total, k = [], 0
        while k < len(columns):
            rows = np.concatenate(columns[k]) if columns[k] else np.zeros((1, self.slices.shape[-1]), np.uint64)
            while len(rows) > 1:
                if len(rows) == 2:
                    rows = np.concatenate([rows, np.zeros_like(rows[:1])])
                thirds = len(rows) // 3
                a, b, c = rows[:thirds], rows[thirds : 2 * thirds], rows[2 * thirds : 3 * thirds]
                half = a ^ b
                if len(columns) == k + 1:
                    columns.append([])
                columns[k + 1].append((a & b) | (half & c))
                rows = np.concatenate([half ^ c, rows[3 * thirds :]])
            total.append(rows[0])
            k += 1
        return total

    def top(self, query: np.ndarray, ids: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The rows with the k highest scores and these scores; ties go to the smaller id. `own` is a row left out."""
        places = self.weighted_sum(query)
        inside = self.all.copy()
        if own is not None:
            inside[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        k = min(k, int(np.bitwise_count(inside).sum()))
        if not k:
            return np.array([], np.int64), np.array([], np.int64)
        edge, sure, level = inside, 0, 0
        for bits in reversed(places):
            ones = edge & bits
            n = int(np.bitwise_count(ones).sum())
            level *= 2
            if sure + n >= k:
                edge, level = ones, level + 1
            else:
                edge, sure = edge & ~bits, sure + n
        # Quantisation takes less than one step from each attribute.
        slack = int(np.abs(query).sum()) if self.shift else 0
        rows = np.flatnonzero(np.unpackbits((inside & self._at_least(places, level - slack)).view(np.uint8), bitorder="little"))
        scores = self.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return rows[best], scores[best]

    def _at_least(self, places: list[np.ndarray], bound: int) -> np.ndarray:
        if bound <= 0:
            return self.all
        above, equal = np.zeros_like(self.all), self.all
        for i in range(max(len(places), bound.bit_length()) - 1, -1, -1):
            bits = places[i] if i < len(places) else np.zeros_like(self.all)
            if bound >> i & 1:
                equal = equal & bits
            else:
                above, equal = above | (equal & bits), equal & ~bits
        return above | equal


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    found = []
    if len(vectors) and len(queries):
        vectors = vectors.sort_values("row", ignore_index=True)
        block, ids, places = BitSlicedBlock(np.stack(vectors["v"].to_numpy())), vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
        for row, query_id, v in zip(queries["row"], queries["vec_id"], queries["v"], strict=True):
            at = int(np.searchsorted(places, row))
            own = at if at < len(places) and places[at] == row else None
            rows, scores = block.top(np.asarray(v), ids, TOP_K, own)
            found += [(row, query_id, ids[r], s) for r, s in zip(rows, scores, strict=True)]
    return pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"]).astype("int64")


def top_inner_products(embeddings: DataFrame, step: int = QUERY_STEP) -> DataFrame:
    """For each vector whose vec_id is divisible by `step`, the TOP_K others with the highest inner product.

    Components are scaled by SCALE and rounded down; scores are whole numbers. Ties go to the
    smaller vec_id. Vectors that are null, empty or hold null or non-finite components, and
    rows without an id, take no part. A query meets vectors of its own length only. Repeated
    rows are vectors of their own.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("v"), F.size("embedding").alias("dims")))
    queries = rows.where(F.col("vec_id") % step == 0)
    n_blocks, n_chunks = rows.count() // BLOCK_VECTORS + 1, queries.count() // QUERIES_AT_ONCE + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def some(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    keys = ["dims", "block", "chunk"]
    left = rows.withColumn("block", some(n_blocks)).withColumn("chunk", every(n_chunks)).groupBy(*keys)
    right = queries.withColumn("chunk", some(n_chunks)).withColumn("block", every(n_blocks)).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(_search_block, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_K)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))
