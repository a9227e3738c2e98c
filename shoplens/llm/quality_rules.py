"""Quality rules with thresholds that adapt to each language and source.

Fixed rules reject texts that are very short or repeat themselves. The other measures
are compared with fences drawn from their distribution among the documents of the same
language and source, held in mergeable quantile (KLL) sketches: sources with few
documents use the merged sketches of their language.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import lookup_join, read_table
from shoplens.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
REPEAT_WINDOW = 3

# Measures held against adaptive fences, with the least distance from the quartile to the
# fence: where nearly all documents are alike, small differences are no defect.
FENCES = {"chars_per_word": 2.0, "symbols_per_word": 0.1, "dup_line_share": 0.5, "repeat_share": 0.4}
FENCE_WIDTH = 3.0
MIN_GROUP_DOCS = 100


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a text.

    n_lines counts the lines that hold a word, n_dup_lines those equal to an earlier one,
    n_repeat_words the words in three-word windows that the text has twice or more.
    """
    if not text:
        return (0,) * 6
    raw = text.encode()
    words = raw.split()
    chars = len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c")))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + REPEAT_WINDOW - max(i, end)
                end = i + REPEAT_WINDOW
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _measure_batch(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in text], columns=MEASURES)


def _ratios() -> dict[str, Column]:
    def per(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    return {
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
    }


def adaptive_fences(measured: DataFrame) -> DataFrame:
    """For each language and source, the highest and lowest value that each ratio may have.

    A fence lies FENCE_WIDTH quartile ranges outside the quartile, and at least the
    distance given in FENCES. Documents that fail the fixed rules do not count.
    """
    ratios = measured.where(~F.col("base_failed")).select("lang", "source", *[c.alias(n) for n, c in _ratios().items()])
    groups = materialize(
        ratios.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in FENCES])
    )
    langs = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"lang_{n}") for n in FENCES])
    both = lookup_join(groups, materialize(langs), ["lang"])
    sketch = {n: F.when(F.col("n") >= MIN_GROUP_DOCS, F.col(n)).otherwise(F.col(f"lang_{n}")) for n in FENCES}
    fences = []
    for n, least in FENCES.items():
        low, high = (F.kll_sketch_get_quantile_double(sketch[n], F.lit(q)) for q in (0.25, 0.75))
        width = F.greatest((high - low) * FENCE_WIDTH, F.lit(least))
        fences += [(low - width).alias(f"low_{n}"), (high + width).alias(f"high_{n}")]
    return materialize(both.select("lang", "source", *fences))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The measures of every document, whether it fails the fixed rules, and whether it is kept.

    A null or empty text has no words and fails. Documents with a null language or source
    form groups of their own. Returns a row for each row of `docs`.
    """
    measure = F.pandas_udf(_measure_batch, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.select("doc_id", "lang", "source", measure("text").alias("m")).select("doc_id", "lang", "source", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    measured = materialize(measured.withColumn("base_failed", failed))
    judged = lookup_join(measured, adaptive_fences(measured), ["lang", "source"], "left")
    inside = ~F.col("base_failed")
    for n, ratio in _ratios().items():
        inside = inside & ratio.between(F.col(f"low_{n}"), F.col(f"high_{n}"))
    return judged.select("doc_id", *MEASURES, "base_failed", F.coalesce(inside, F.lit(False)).alias("kept"))


def filter_documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
