"""Toxicity scores from a lexicon searched with Levenshtein automata.

The lexicon (whole words and word stems) is fitted on a bounded sample of labelled
documents and held in a trie. Texts are run through the product of that trie and the
automaton that accepts words within one edit, so misspelled terms are caught too. Each hit
weighs less where the words around it quote or report, more where they address someone;
a logistic curve turns a document's weight into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read_table
from shoplens.llm.worker_memory import kept_alone

# Labelled documents read for the fit, at most; they are chosen by a hash of their id.
MAX_TRAINING_DOCS = 8_000
THRESHOLD = 0.7

# Common English insults that count from the start, however small the training sample is.
SEED_TERMS = "idiot moron stupid loser pathetic scum trash worthless disgusting clown imbecile bastard bitch asshole retard dumbass".split()
QUOTING = frozenset("said says called calls quote quoted wrote writes word term dit sagte dijo schrieb".split())
ADDRESSING = frozenset("you your youre ur du dich vous toi tu eres".split())
QUOTE_MARKS = frozenset("\"“”«»„")
CONTEXT_WORDS = 6
QUOTED_WEIGHT, ADDRESSED_WEIGHT = 0.4, 1.5

STEM_LENGTHS = range(4, 11)
MIN_FUZZY_LENGTH = 5
# Likelihood ratio (G) that a new term must reach; well above what chance gives among all words.
MIN_EVIDENCE = 22.0
# Toxic documents that it must add to those already explained.
MIN_NEW_DOCS = 2
CLEAR_WEIGHT = 3.0

WORD = re.compile(r"\w+")


@dataclass
class Lexicon:
    """Terms by weight, words that only look like misspelled terms, and the logistic curve."""

    words: dict[str, float]
    stems: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-4.0, 2.0, 2.0)


class Matcher:
    """The lexicon's trie times the Levenshtein automaton for one edit, made deterministic as words need it.

    A state is a set of (trie node, edits so far); `step` remembers the next state for every
    state and letter met. Stems match at any beginning of a word, without edits.
    """

    def __init__(self, lexicon: Lexicon):
        self.next: list[dict[str, int]] = [{}]
        self.word_at: dict[int, tuple[str, float]] = {}
        self.stem_at: dict[int, tuple[str, float]] = {}
        for terms, ends in ((lexicon.words, self.word_at), (lexicon.stems, self.stem_at)):
            for term, weight in terms.items():
                node = 0
                for c in term:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = self.next[node][c]
                ends[node] = (term, weight)
        self.ordinary = lexicon.ordinary
        self.states: dict[frozenset, int] = {}
        self.parts: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.exact: list[tuple[str, float] | None] = []
        self.near: list[tuple[str, float] | None] = []
        self.stem: list[tuple[str, float] | None] = []
        self.start = self._state({(0, 0)})
        self.known: dict[str, tuple[str, float, bool] | None] = {}

    def _state(self, parts: Iterable[tuple[int, int]]) -> int:
        """The number of a state, after a missing letter is allowed for; -1 if nothing can match."""
        parts = set(parts)
        parts |= {(n, 1) for node, e in parts if e == 0 for n in self.next[node].values()}
        parts = frozenset(p for p in parts if p[1] == 0 or (p[0], 0) not in parts)
        if not parts:
            return -1
        if parts not in self.states:
            self.states[parts] = len(self.steps)
            self.steps.append({})
            self.parts.append(parts)
            best = [[], [], []]
            for node, e in parts:
                if node in self.word_at and (e == 0 or len(self.word_at[node][0]) >= MIN_FUZZY_LENGTH):
                    best[e].append(self.word_at[node])
                if node in self.stem_at and e == 0:
                    best[2].append(self.stem_at[node])
            for kind, found in zip((self.exact, self.near, self.stem), best, strict=True):
                kind.append(max(found, key=lambda t: (t[1], t[0]), default=None))
        return self.states[parts]

    def _step(self, state: int, c: str) -> int:
        moved = set()
        for node, e in self.parts[state]:
            if c in self.next[node]:
                moved.add((self.next[node][c], e))
            if e == 0:
                moved |= {(node, 1), *((n, 1) for n in self.next[node].values())}
        self.steps[state][c] = to = self._state(moved)
        return to

    def find(self, word: str) -> tuple[str, float, bool] | None:
        """The term that a lower-case word holds, its weight, and whether it took an edit."""
        state, stem = self.start, None
        for c in word:
            to = self.steps[state].get(c)
            state = self._step(state, c) if to is None else to
            if state < 0:
                break
            stem = self.stem[state] or stem
        if state >= 0 and self.exact[state]:
            return (*self.exact[state], False)
        if stem:
            return (*stem, False)
        if state >= 0 and self.near[state] and word not in self.ordinary:
            return (*self.near[state], True)
        return None

    def lookup(self, words: list[str]) -> list[int]:
        """The places of words that match, by way of a table of words seen before."""
        known = self.known
        if len(known) > 200_000:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.find(w)
        return [i for i, w in enumerate(words) if known[w]]


def evidence(text: str | None, matcher: Matcher) -> tuple[float, float]:
    """The weight of the terms found in a text, as written and misspelled, after a look at their contexts."""
    if not text:
        return 0.0, 0.0
    lower = text.lower()
    words = WORD.findall(lower)
    hits = matcher.lookup(words)
    if not hits:
        return 0.0, 0.0
    spans, want = {}, set(hits)
    for i, m in enumerate(WORD.finditer(lower)):
        if i in want:
            spans[i] = m.span()
    total = [0.0, 0.0]
    for i in hits:
        _, weight, misspelled = matcher.known[words[i]]
        near = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
        a, b = spans[i]
        if not QUOTE_MARKS.isdisjoint(lower[max(0, a - 2) : a]) and not QUOTE_MARKS.isdisjoint(lower[b : b + 2]):
            weight *= QUOTED_WEIGHT
        if not QUOTING.isdisjoint(near):
            weight *= QUOTED_WEIGHT
        elif not ADDRESSING.isdisjoint(near):
            weight *= ADDRESSED_WEIGHT
        total[misspelled] += weight
    return total[0], total[1]


def _g(pos: int, neg: int, n_pos: int, n_neg: int) -> float:
    """How much more a term occurs in toxic documents than chance allows; 0 if it does not."""
    n, share = pos + neg, n_pos / (n_pos + n_neg)
    if not n or pos / n <= share:
        return 0.0
    return 2 * (pos * math.log(pos / n / share) + (neg * math.log(neg / n / (1 - share)) if neg else 0))


def fit_lexicon(texts: list[str], toxic: list[int]) -> Lexicon:
    """Pick terms one by one: each the best sign of the toxic documents not yet explained.

    Copies of a text count once. Without toxic or without clean texts only SEED_TERMS count.
    """
    labelled = dict(zip(texts, toxic, strict=True))
    texts, y = list(labelled), np.array(list(labelled.values()), float)
    lexicon = Lexicon(dict.fromkeys(SEED_TERMS, CLEAR_WEIGHT), {})
    n_pos, n_neg = int(y.sum()), int(len(y) - y.sum())
    if not n_pos or not n_neg:
        return lexicon

    def terms(text: str) -> set[str]:
        """Words, marked by a blank at their end, and stems."""
        words = {w for w in WORD.findall(text.lower()) if len(w) >= 4}
        return {w + " " for w in words} | {w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n}

    seeds = {t + " " for t in SEED_TERMS}
    left = [s for t, v in zip(texts, y, strict=True) if v and (s := terms(t)).isdisjoint(seeds)]
    counts = Counter(x for s in left for x in s)
    least = MIN_EVIDENCE / (2 * math.log((n_pos + n_neg) / n_pos))
    candidates = {x for x, n in counts.items() if n >= least}
    negative = Counter(x for t, v in zip(texts, y, strict=True) if not v for x in terms(t) & candidates)
    candidates = {x for x in candidates if _g(counts[x], negative[x], n_pos, n_neg) >= MIN_EVIDENCE}
    positive = dict(counts)
    while candidates:
        # Of equally good terms the longest is the most specific.
        best = max(candidates, key=lambda x: (_g(counts[x], negative[x], n_pos, n_neg), len(x), x))
        if counts[best] < MIN_NEW_DOCS:
            break
        share = (positive[best] + 0.5) / n_pos / ((negative[best] + 0.5) / n_neg)
        (lexicon.words if best[-1] == " " else lexicon.stems)[best.strip()] = min(CLEAR_WEIGHT, math.log(share))
        for s in [s for s in left if best in s]:
            counts.subtract(s & candidates)
        left = [s for s in left if best not in s]

    matcher = Matcher(lexicon)
    clean_words = {w for t, v in zip(texts, y, strict=True) if not v for w in WORD.findall(t.lower())}
    lexicon.ordinary = frozenset(w for w in clean_words if (m := matcher.find(w)) and m[2])
    matcher = Matcher(lexicon)
    x = np.array([_features(*evidence(t, matcher)) for t in texts])
    lexicon.curve = tuple(_fit_curve(x, y).tolist())
    return lexicon


def _features(plain: float, misspelled: float) -> tuple[float, float, float]:
    return 1.0, math.log1p(plain), math.log1p(misspelled)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's steps, drawn towards a weight of 2 for every kind of hit."""
    prior, strength = np.array([-4.0, 2.0, 2.0]), np.diag([0.01, 0.3, 0.3])
    b = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (y - p) - strength @ (b - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + strength
        b = b + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return np.maximum(b, [-20, 0, 0])


@kept_alone
def _matcher(words: tuple, stems: tuple, ordinary: frozenset) -> Matcher:
    """The matcher that a Python worker keeps from task to task, with the words it has seen; only the latest lexicon's."""
    return Matcher(Lexicon(dict(words), dict(stems), ordinary))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """The probability, from 0 to 1, that a text is toxic; a null or empty text gets the lowest score."""
    terms = tuple(lexicon.words.items()), tuple(lexicon.stems.items()), lexicon.ordinary
    curve = np.array(lexicon.curve)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _matcher(*terms)
        for texts in batches:
            # One text at a time: a whole batch of them as Python strings would take its memory once more.
            x = np.array([_features(*evidence(t.as_py(), matcher)) for t in texts]).reshape(-1, 3)
            yield pa.array(1 / (1 + np.exp(-(x @ curve))))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def is_held_out(doc_id: str | Column) -> Column:
    """A third of the documents, by the checksum of their id, on which nothing is fitted."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit the lexicon on at most about MAX_TRAINING_DOCS labelled documents that are not held out.

    Labels (doc_id, toxic) that are null are left out; of several for one document the
    highest counts.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, MAX_TRAINING_DOCS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sorted((r.doc_id, r.text, int(r.toxic > 0)) for r in rows.select("doc_id", "text", "toxic").collect())
    return fit_lexicon([r[1] for r in rows], [r[2] for r in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of `docs`.

    Null and empty texts get the lowest score, and repeated rows a row each. Without usable
    labels the score rests on SEED_TERMS alone.
    """
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity_score(F.col("text"), fit_on_labels(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose score stays below THRESHOLD."""
    return docs.where(toxicity_score(F.col("text"), fit_on_labels(docs, labels)) < THRESHOLD)


def score_corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
