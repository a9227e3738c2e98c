"""The corpus operators against brute force, on small tables made up for the tests.

The tables hold null and empty texts, a null id, repeated rows, copies, near copies and an
extra column whose name the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import (
    jaccard_join,
    lm_scoring,
    mixing,
    packing,
    pseudonyms,
    quality_rules,
    repeated_passages,
    sharding,
    topk_search,
    toxicity,
)
from shoplens.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    texts += texts[:5] + [t + " end" for t in texts[5:15]] + [None, "", " \n", "é " * 40]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), 0, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "an odd row without an id", "en", "a", 0, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for i, text, *_ in made_up_rows():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs).collect()}
    assert {i: found[i] for i in group} == {i: (len(sets[i]), group[i]) for i in group}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_many_edits_of_one_text_match_brute_force(spark, width, percent):
    # Made-up texts: one base with one to six words replaced, so some link and most do not.
    rows, sets = [], {}
    for i in range(60):
        words = [f"w{k}" for k in range(150)]
        for e in range(i % 7):
            words[(i * 37 + e * 23) % 150] = f"new{i}x{e}"
        rows.append((i, " ".join(words)))
        sets[i] = {tuple(words[k : k + width]) for k in range(151 - width)}
    links = {a: [b for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    group = {i: i for i in sets}
    for _ in sets:
        group = {a: min(group[b] for b in links[a]) for a in sets}
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_texts_without_a_partner_are_not_compared(spark):
    # Made-up texts: one base with words of their own in six places, so all share much and none links; and one pair.
    rows = []
    for i in range(40):
        words = [f"w{k}" for k in range(150)]
        for e in range(6):
            words[(i * 7 + e * 23) % 150] = f"new{i}x{e}"
        rows.append((i, " ".join(words)))
    rows.append((40, rows[0][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _, sets, keys, _ = jaccard_join._index(docs, 4, 85)
    assert sets.count() == keys.select("node").distinct().count() == 2
    assert {r.doc_id for r in jaccard_join.link_documents(docs).collect() if r.component_id != r.doc_id} == {40}


@pytest.mark.parametrize("percent", [30, 60, 80, 85, 99, 100])
def test_first_shingles_sent_hold_all_that_a_linked_set_tests(percent):
    for m in range(1, 250):
        for n in range(jaccard_join.least_overlap(m, percent), 100 * m // percent + 1):
            common = -(-percent * (n + m) // (100 + percent))
            if common <= min(n, m):
                assert jaccard_join.first_sent(m, percent) >= min(m, jaccard_join.first_test(n, percent) + m - common)


def test_whole_sets_reach_workers_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen = spark.conf.get(setting), []

    def noted(df):
        seen.append(int(spark.conf.get(setting)))
        return materialize(df)

    monkeypatch.setattr(jaccard_join, "materialize", noted)
    rows = [(i, f"one two three four five six seven eight {i % 2}") for i in range(4)]
    assert len(jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == 4
    assert max(seen) <= 1000
    assert spark.conf.get(setting) == before


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    # Made-up texts: with two of 100 words replaced, 81% of the five-word shingles are common; with three, 73%.
    words = [f"w{k}" for k in range(100)]
    two, three = (" ".join(f"new{k}" if k in at else w for k, w in enumerate(words)) for at in ((30, 60), (20, 50, 80)))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, two), (3, three)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    # Made-up texts; ids are missing, repeated, or hold two texts.
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (None, c + " end"), (3, d), (None, d), (4, ""), (None, None)]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.text or "", r.doc_id or 0) for r in kept)
    assert texts[:5] == [("", 0), ("", 4), (a, 1), (b, 2), texts[4]] and texts[5:] == [(d, 3)]
    assert texts[4] in [(c, 0), (c + " end", 0)]


def test_passages_match_brute_force(docs):
    seen, expected = {}, {}
    rows = sorted({(i, t or "") for i, t, *_ in made_up_rows() if i is not None})
    for i, text in rows:
        raw = text.encode()
        gone = {p for k in range(len(raw) - 49) if seen.setdefault(raw[k : k + 50], i) < i for p in range(k, k + 50)}
        expected[i] = bytes(b for p, b in enumerate(raw) if p not in gone)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_earlier_passages(docs).collect()}
    found.pop(None)
    assert found == expected
    assert hashlib.sha256(found[60]).digest() == hashlib.sha256(expected[60]).digest()


def test_texts_reach_the_passage_search_in_small_batches(spark, monkeypatch):
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []

    def noted(df):
        seen.append(int(spark.conf.get(setting)))
        return materialize(df)

    monkeypatch.setattr(repeated_passages, "materialize", noted)
    docs = spark.createDataFrame([(1, "ab" * 40), (2, "ab" * 40 + "c")], "doc_id long, text string")
    assert repeated_passages.remove_earlier_passages(docs).count() == 2
    assert max(seen) <= 1000


@pytest.mark.parametrize("module", [packing, lm_scoring])
def test_texts_reach_the_tokenizer_in_small_batches(spark, monkeypatch, vocabulary, module):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen = spark.conf.get(setting), []

    def noted(df):
        seen.append(int(spark.conf.get(setting)))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", noted)
    docs = spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string")
    found = packing.pack_pieces(packing.tokenized_pieces(docs, vocabulary)) if module is packing else lm_scoring.score_documents(docs, vocabulary)
    assert found.count() == 2
    assert seen[0] <= 1000
    assert spark.conf.get(setting) == before


def test_packing_keeps_all_tokens_in_gapless_sequences(docs, vocabulary):
    rows = packing.pack_pieces(packing.tokenized_pieces(docs, vocabulary)).toPandas()
    assert len(rows) == len(made_up_rows())
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() <= packing.SEQUENCE_TOKENS


def test_token_ids_equal_the_tokenizers(spark, vocabulary):
    # Made-up texts with special marks, letters that change their length in lower case, and one of several sequences.
    texts = ["a<|endoftext|>b <|startoftext|>", "İstanbul ISTANBUL ǅ ΣΑΣ straße", "don't 12,5% \u00a0x\u2003y e\u0301t\u00e9", "tab\there\r\n  two", "", "word list " * 3000]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 4096):
            expected[i, k // 4096] = (k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes()))
    rows = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected


def test_mix_keeps_near_its_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == len(made_up_rows()) and (rows["taken"] <= 2 * rows["size"]).all()
    taken = rows.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(taken["taken"] - taken["target"]) <= 2 * mixing.BLOCK_WORDS).all()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_seats_follow_the_highest_quotients():
    assert mixing.sainte_lague(7, [53, 24, 23]) == [3, 2, 2]
    assert sum(mixing.sainte_lague(1000, [5, 2, 1, 0])) == 1000


def test_shards_are_numbered_without_gaps(docs):
    rows = sharding.shard_documents(docs, 4).toPandas()
    assert len(rows) == len(made_up_rows())
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_shards_have_even_bytes_and_whole_groups_of_copies(spark):
    # Made-up texts: 2,000 alone, one with copies that fill most of a shard, one with more than a shard holds, and many empty ones.
    rng = random.Random(8)
    texts = ["x" * rng.randint(1, 400) + str(i) for i in range(2000)]
    texts += ["most of a shard " * 10] * 500 + ["more than a shard " * 20] * 700 + [None, ""] * 400
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice("aaaab")) for i, t in enumerate(texts)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()
    shards = {i: s for i, s in zip(found["doc_id"], found["shard"], strict=True)}
    for text in ("most of a shard " * 10, ""):
        assert len({shards[i] for i, t in enumerate(texts) if (t or "") == text}) == 1


def test_quality_measures_and_fixed_rules(docs):
    assert quality_rules.measure_text("a b c a b c\nx #\nx #") == (10, 10, 2, 3, 1, 6)
    rows = quality_rules.quality_verdicts(docs).collect()
    assert len(rows) == len(made_up_rows()) and not any(r.kept and r.base_failed for r in rows)


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(200)] + [(200, None), (250, [1.0, None] * 4), (300, [float("nan")] * 8)]
    found = topk_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:200]}
    expected = set()
    for q in (0, 50, 100, 150):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_language_model_matches_plain_python(spark, vocabulary):
    # With a made-up long text that repeats its words hundreds of times.
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([*made_up_rows(), (1000, "w1 w2 and more " * 300, "en", "a", 0, "x")], SCHEMA)
    texts = [r.text or "" for r in docs.collect()]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    pairs = [Counter(zip([lm_scoring.START_ID, *x], x, strict=False)) for x in ids]
    all_pairs = sum(pairs, Counter())
    expected = []
    for x, own in zip(ids, pairs, strict=True):
        others = all_pairs - own
        begun, ended = Counter(), Counter()
        for (a, b), n in others.items():
            begun[a] += n
            ended[b] += n
        score = 0.0
        for (a, b), n in own.items():
            backed_off = lm_scoring.BACKOFF * max(ended[b], 1) / others.total()
            score += n * math.log(others[a, b] / begun[a] if others[a, b] else backed_off)
        expected.append((len(x), score))
    rows = lm_scoring.score_documents(docs, vocabulary).collect()
    assert all((r.mean_log_score is None) == (r.n_tokens == 0) for r in rows)
    found = sorted((r.n_tokens, r.log_score) for r in rows)
    np.testing.assert_allclose(found, sorted(expected), rtol=1e-5)


def test_workers_keep_one_lexicon_only():
    for term in ("first", "second", "third"):
        assert toxicity._matcher(((term, 1.0),), (), frozenset()).find(term) == (term, 1.0, False)
    assert toxicity._matcher.cache_info().currsize == 1


def test_plans_do_not_show_the_pseudonym_key(spark):
    docs = spark.createDataFrame([(1, "from 10.0.0.1"), (2, None)], "doc_id long, text string")
    hidden = pseudonyms.pseudonymize_documents(docs, "a made-up key")
    texts = {r.doc_id: r.text for r in hidden.collect()}
    assert texts[1] != "from 10.0.0.1" and texts[2] is None and hidden.columns == docs.columns
    assert texts[1] == docs.select(pseudonyms.pseudonymize_text("a made-up key", F.col("text"))).first()[0]
    assert "a made-up key" not in hidden._jdf.queryExecution().toString()
    assert pseudonyms.session_key(spark) == pseudonyms.session_key(spark)


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up card number, address and dates.
    texts = ["card 4111 1111 1111 1111 on 2024-02-29", "4111111111111111", "4111111111111112", "from 10.0.0.1", None, "", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = [r[0] for r in df.select(pseudonyms.pseudonymize_text("key", F.col("text"))).collect()]
    assert out[0].split(" on ")[0].replace(" ", "") == "card" + out[1] and out[1] != texts[1]
    assert out[2:3] + out[4:] == texts[2:3] + texts[4:] and out[3] != texts[3]
    n = spark.range(75 * 487).select(pseudonyms.permute_number("key", "date", F.col("id"), F.lit(75), F.lit(487)).alias("y"))
    assert n.agg(F.countDistinct("y"), F.max("y")).first() == (75 * 487, 75 * 487 - 1)


def test_long_phone_numbers_get_pseudonyms(spark):
    # Made-up phone numbers with 20 and 19 digits after the country code.
    texts = ["call +123 4567 8901 2345 6789 0123 now", "call +123 4567 8901 2345 6789 012 now"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for old, new in zip(texts, [r[0] for r in df.select(pseudonyms.pseudonymize_text("key", F.col("text"))).collect()], strict=True):
        assert new != old and new.startswith("call +123 ") and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)


def test_secrets_in_any_case_and_national_phone_numbers_get_pseudonyms(spark):
    # Made-up tokens and phone numbers, then texts that only look like these.
    token = "0123456789abcdef" * 2 + "ab"
    phones = ["(017) 555-7713", "030 1234567", "0171/555 77 13", "01 23 45 67 89", "555-123-4567"]
    others = ["pages (2005) 1123-1130", "version 1.030 12345", "on 01-02-2024", "in 200 of 3000", "0.5 123 4567"]
    texts = [token, token.upper(), token[:17] + token[17:].upper(), *phones, *others]
    df = spark.createDataFrame([(f"see {t}, ok",) for t in texts], "text string")
    out = [r[0][4:-4] for r in df.select(pseudonyms.pseudonymize_text("key", F.col("text"))).collect()]
    assert out[0] != token and out[1] == out[0].upper() and out[2] == out[0]
    for old, new in zip(phones, out[3:8], strict=True):
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert out[8:] == others


def test_misspelled_and_quoted_terms():
    # Made-up insults of no one.
    matcher = toxicity.Matcher(toxicity.fit_lexicon([], []))
    assert matcher.find("idiot") and matcher.find("idiiot")[2] and not matcher.find("table")
    plain, quoted = (toxicity.evidence(t, matcher)[0] for t in ("what an idiot", 'the word "idiot" was quoted'))
    assert plain > quoted > 0


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_pieces(packing.tokenized_pieces(none, vocabulary)).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert jaccard_join.link_documents(none).count() == 0
    assert repeated_passages.remove_earlier_passages(none).count() == 0
    assert quality_rules.quality_verdicts(none).count() == 0
    assert lm_scoring.score_documents(none, vocabulary).count() == 0
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def test_workers_keep_one_table_at_a_time(vocabulary):
    packing.word_ids(vocabulary, 10)
    assert packing.word_ids.cache_info().currsize == 1
    toxicity._matcher((("term", 1.0),), (), frozenset())
    assert (packing.word_ids.cache_info().currsize, toxicity._matcher.cache_info().currsize) == (0, 1)
    packing.word_ids(vocabulary, 20)
    assert (packing.word_ids.cache_info().currsize, toxicity._matcher.cache_info().currsize) == (1, 0)


def test_comparing_whole_sets_takes_one_python_worker_a_task(spark, capsys):
    sets = materialize(spark.createDataFrame([(i, bytes(range(i, i + 8))) for i in range(4)], "node long, shingles binary"))
    pairs = materialize(spark.createDataFrame([(0, 1), (2, 3)], "a long, b long"))
    compared, tables = jaccard_join._with_sets(sets, pairs)
    assert sorted((r.a, r.b, r.x[0], r.y[0]) for r in compared.collect()) == [(0, 1, 0, 1), (2, 3, 2, 3)]
    compared.explain()
    jaccard_join._release(tables)
    # The last join merges shuffled sets, so what compares them runs apart from what looks them up.
    assert "SortMergeJoin" in next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
