"""Passwords, keys and tokens in texts, found by one combined automaton of all rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_automaton import Automaton, Expression
from shoplens.llm.common import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of `pattern` with a tail of `least` characters or more.

    The tail starts with the character that makes a match complete. Matches with a shorter one
    are dropped, but still hide what lies within them.
    """

    kind: str
    pattern: str
    least: int
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 12),
    Rule("hex", r"[0-9a-f]+", 32),
)
MORE_RULES = (
    Rule("upper_hex", r"[0-9A-F]+", 32),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]+", 36),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]+", 16),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 16),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 16),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", 1),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<kind:string,start:long,end:long>>"


def secret_spans(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets of a text as an array of (kind, start, end), in code points, the end excluded.

    Matches of one rule are taken from the left and don't overlap; those of different rules
    may. They are ordered by start, then by the order of the rules. A null or empty text has none.
    """
    automaton = Automaton([Expression(r.pattern, r.any_case) for r in rules], [r.least for r in rules])

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = (sorted((start, i, end) for i, start, end in matches) for matches in automaton.search(texts.tolist()))
        return pd.Series([[{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in spans] for spans in found], dtype=object)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with the number of secrets by base rule, a hash of these and all spans.

    Repeated rows stay repeated, a null doc_id stays null, an empty table gives no rows, and
    other columns of `docs` are left out.
    """
    base = [r.kind for r in BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    found = docs.select("doc_id", secret_spans("text").alias("found"))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def scan_corpus_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_documents(read_table(spark, tables_dir, "documents"))
