"""How five document filters overlap, whatever the order in which they are applied.

One pass over the bytes of each text finds which filters it fails. A document's part, failures
and labels are all that the audit needs, so texts never travel between machines, and every
order of the filters is worked out from counts.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read_table

# What each filter takes out: texts that are short, repetitive, mostly capitals, with symbols, copies.
FILTERS = "ABCDE"
MIN_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
# Bytes that one step takes of a long text.
BLOCK_BYTES = 1 << 20

# States of the transducer, and the signs that it can give for a byte.
BETWEEN, WITHIN = 0, 1
WORD_START, WORD_END, CAPITAL, CODE_POINT, SYMBOL = (1 << i for i in range(5))


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state by byte, which the state before doesn't alter, and the signs by state and byte."""
    byte = np.arange(256)
    space = (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    signs = CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) | CODE_POINT * (byte & 0xC0 != 0x80)
    signs |= SYMBOL * np.isin(byte, list(SYMBOLS))
    return np.where(space, BETWEEN, WITHIN), np.stack([signs | WORD_START * ~space, signs | WORD_END * space]).astype(np.uint8)


_NEXT, _SIGNS = _transducer()
_HAS_SIGN = np.arange(32)[:, None] >> np.arange(5) & 1


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a text."""
    raw = (text or "").encode()
    words: set[bytes] = set()
    counts, state, start = np.zeros(5, np.int64), BETWEEN, 0
    for at in range(0, len(raw), BLOCK_BYTES):
        block = np.frombuffer(raw, np.uint8, min(BLOCK_BYTES, len(raw) - at), at)
        after = _NEXT[block]
        signs = _SIGNS[np.append(state, after[:-1]), block]
        counts += np.bincount(signs, minlength=32) @ _HAS_SIGN
        starts, ends = ((np.flatnonzero(signs & sign) + at).tolist() for sign in (WORD_START, WORD_END))
        if state == WITHIN:
            starts.insert(0, start)
        state = int(after[-1])
        if state == WITHIN:
            start = starts.pop()
        # A set is a hash table that compares the bytes of words with equal hashes.
        words.update(raw[a:b] for a, b in zip(starts, ends, strict=True))
    if state == WITHIN:
        words.add(raw[start:])
    return int(counts[0]), len(words), *counts[2:].tolist()


def _failed(text: str | None) -> int:
    """The filters A to D that a text fails, as bits."""
    words, distinct, capitals, points, symbols = measure(text)
    checks = (words < MIN_WORDS, 100 * distinct < DISTINCT_PERCENT * words, 100 * capitals > CAPITAL_PERCENT * points, symbols > 0)
    return sum(1 << i for i, fails in enumerate(checks) if fails)


def _failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents n by part, failed filters (as bits), good and toxic."""

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(_failed, na_action=None)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("same")
    )
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labeled = rows.join(labels, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    # Copies of a text are counted before they meet, so one with very many is no burden.
    copies = labeled.groupBy("doc_id", "same", *kind).agg(F.count("*").alias("n")).groupBy("same", *kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("first")
    )
    least = F.min("least").over(Window.partitionBy("same"))
    copies = copies.withColumn("first", F.when(least.isNull(), F.col("n")).when(F.col("least") == least, F.col("first")).otherwise(0))
    copy_bit = 1 << FILTERS.index("E")
    split = F.array(
        F.struct("failed", F.col("first").alias("n")),
        F.struct(F.col("failed").bitwiseOR(copy_bit).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
    )
    counts = copies.select("part", "good", "toxic", F.explode(split).alias("of")).select("part", "good", "toxic", "of.*")
    return counts.groupBy(*kind).agg(F.sum("n").alias("n"))


@functools.cache
def _steps() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Every step of every order, and which sets of failed filters (columns) each measure counts there."""
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = pd.DataFrame([(order, step) for order in orders for step in range(1, len(FILTERS) + 1)], columns=["filter_order", "step"])
    own = np.array([1 << FILTERS.index(order[step - 1]) for order, step in steps.itertuples(index=False)])[:, None]
    earlier = np.array([sum(1 << FILTERS.index(f) for f in order[: step - 1]) for order, step in steps.itertuples(index=False)])[:, None]
    failed = np.arange(1 << len(FILTERS))
    removed = (failed & own != 0) & (failed & earlier == 0)
    counted = {
        "kept": failed & (own | earlier) == 0,
        "removed": removed,
        "redundant": (failed & own != 0) & (failed & earlier != 0),
        "unique_fails": np.broadcast_to(failed == own, removed.shape),
        "good_lost": removed,
        "toxic_lost": removed,
        "shapley": (own == own.T).astype(np.int64) @ removed,
    }
    return steps, {name: mask.astype(np.int64) for name, mask in counted.items()}


RESULT = "part string, filter_order string, step int, " + ", ".join(
    f"{name} long" for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
)


def _audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    steps, counted = _steps()
    whose = {"good_lost": counts[counts["good"]], "toxic_lost": counts[counts["toxic"]]}
    result = steps.assign(part=counts["part"].iloc[0])
    for name, times in counted.items():
        rows = whose.get(name, counts)
        result[name] = times @ np.bincount(rows["failed"], rows["n"], 1 << len(FILTERS)).astype(np.int64)
    return result[[field.split()[0] for field in RESULT.split(", ")]]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter takes out at each step of every order, for each part (language) of the documents.

    kept: documents left after the step; removed: those it takes out; redundant: those it would
    take out, had an earlier filter not done so; unique_fails: those that fail only this filter;
    good_lost and toxic_lost: removed ones with such a label; shapley: what the filter removes,
    summed over all orders.

    A null text counts as empty and a null language as "". A document is a copy if one with a
    smaller doc_id has the same text; a null doc_id counts as greater than all others, and rows
    with equal doc_id are no copies of each other. Of several labels of a document, any counts.
    An empty table gives no rows.
    """
    return _failures(docs, labels).groupBy("part").applyInPandas(_audit_part, RESULT)


def audit_corpus_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interactions over all documents."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
