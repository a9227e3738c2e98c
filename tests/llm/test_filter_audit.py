"""The filter audit against applying the filters in every order, on made-up rows."""

from __future__ import annotations

import itertools
import re

import pytest

from shoplens.llm import filter_audit

WORDS = " ".join(f"w{i}" for i in range(250))
DOCS = [
    (1, WORDS, "en"), (2, WORDS, "en"), (3, WORDS, None), (3, WORDS, None), (4, "short #", "en"), (5, "A B C " * 100, ""), (6, None, "de"),
    (7, "", "de"), (8, "é " * 300, "de"), (None, WORDS, "en"), (None, "nowhere else", "en"), (9, WORDS + " $", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (5, 0, 1), (99, 1, 1), (None, 1, 1)]


def failed(doc_id: int | None, text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    later = float("inf")
    same = [i for i, t, _ in DOCS if (t or "") == text and (later if i is None else i) < (later if doc_id is None else doc_id)]
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": same,
    }
    return "".join(f for f, fails in checks.items() if fails)


def test_every_step_of_every_order_matches_brute_force(spark):
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, lang string, part int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    good, toxic = ({i for i, *flags in LABELS if i is not None and flags[k] == 1} for k in (0, 1))
    fails = [(i, lang or "", failed(i, text or "")) for i, text, lang in DOCS]
    expected, removals = {}, {}
    for part, order in itertools.product(("en", "de", ""), itertools.permutations("ABCDE")):
        left = [d for d in fails if d[1] == part]
        for step, f in enumerate(order, 1):
            removed = [d for d in left if f in d[2]]
            gone = [d for d in fails if d[1] == part and f in d[2] and d not in left]
            left = [d for d in left if f not in d[2]]
            removals[part, f] = removals.get((part, f), 0) + len(removed)
            only = sum(d[1] == part and d[2] == f for d in fails)
            labeled = [sum(d[0] in ids for d in removed) for ids in (good, toxic)]
            expected[part, "".join(order), step] = [len(left), len(removed), len(gone), only, *labeled]
    assert found == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_measures_whatever_the_block(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK_BYTES", block)
    for text in ("", "a", " a b a ", "É É É A#", "x" * 50 + "\nyy", "a b \x1c c"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        symbols = re.findall(r"[#$%&*|]", text)
        assert filter_audit.measure(text) == (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(symbols))


def test_no_documents_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
