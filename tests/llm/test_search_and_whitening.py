"""Lexical search, shingle groups and whitening against brute-force versions, on made-up rows with odd ones among them."""

import math
import random
import re

import numpy as np
import pytest

from tapeline.llm import graphs, lexical, shingles, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
lowered = lambda text: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with columns that operators also use."""
    random.seed(8)
    words = ["the", "The", "river", "É", "é", "日本", "x-ray", "7", "#", "\n", "\x00", *(f"w{i}" for i in range(40))]
    texts = [" ".join(random.choices(words, k=random.choice([3, 20, 20, 90]))) for _ in range(300)]
    texts += [None, "", " \n ", "river", texts[4], texts[4], "river bank " * 400_000, "z" * 3_000_000]
    rows = [(i, t, "old", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "the river", "old", None)], "doc_id long, text string, rank string, score double").cache()


def ranking(docs, items, k):
    terms = {i: TERM.findall(lowered(t)) for i, t in docs if i is not None and t is not None}
    terms = {i: t for i, t in terms.items() if t}
    n, length = len(terms), sum(map(len, terms.values()))
    found = set()
    for item, text in items:
        scores = dict.fromkeys(terms, 0)
        for term in set(TERM.findall(lowered(text))):
            held = {i: t.count(term) for i, t in terms.items() if term in t}
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * len(held) + 1)))
            for i, tf in held.items():
                m = 50 + 50 * len(terms[i]) * n // length
                scores[i] += w * (1_000_000_000 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s)[:k]
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("pass_terms", [50_000, 5])
def test_ranked_search(spark, odd_docs, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(lexical, "PIECE_BYTES", 1000)
    items = [(1, "The river w1 w2 w2"), (2, "É 日本 7"), (3, "w3"), (4, None), (5, " -- "), (6, "nowhere"), (None, "w1")]
    got = lexical.rank_documents(odd_docs, spark.createDataFrame(items, "item_id long, text string"), 12)
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert {tuple(r) for r in got.collect()} == ranking(docs, [i for i in items if i[0]], 12)


def test_bounds_hold_for_every_document():
    chance = np.random.default_rng(1)
    terms = np.repeat(np.arange(20), 6)
    stratum = lexical.Stratum(70, np.arange(30), chance.integers(0, 30, 120), terms, chance.integers(1, 9, 120), chance.integers(1, 99, 20))
    owners = stratum.owners
    assert len(owners) == 120
    for query in (np.array([3]), np.array([0, 7, 19])):
        pairs = {(o, t) for o, t in zip(owners, terms) if t in query}
        if len(pairs) == 6 * len(query):  # no document repeats a term here
            assert stratum.scores(query).max() <= stratum.most[query].sum()


def groups(texts):
    """Smallest id linked to each, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[a] > group[b] and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a], changed = group[b], True
    return sets, group


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_near_duplicates(spark, odd_docs, monkeypatch, block):
    """Small blocks make a bucket's members meet in several tasks."""
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(shingles, "PIECE_BYTES", 100)
    random.seed(5)
    base = [f"b{random.randrange(900)}" for _ in range(120)]
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect() if r["doc_id"] is not None and len(r["text"] or "") < 10_000}
    for i in range(1000, 1120):  # variants of one text, some of which are linked to others but not to the first
        edited = list(base)
        for _ in range(random.randrange(4)):
            edited[random.randrange(120)] = f"e{random.randrange(4)}"
        texts[i] = " ".join(edited).upper() if i % 9 == 0 else "\t".join(edited)
    frame = spark.createDataFrame([*((i, t, True) for i, t in texts.items()), (None, texts[1000], False), (None, "alone", None)], "doc_id long, text string, kept boolean")
    sets, group = groups(texts)
    rows = shingles.near_duplicates(frame).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows if r["doc_id"] is not None} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in texts}
    assert {(r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None} == {(group[1000], False), (None, True)}
    assert len(set(group.values())) < len(group) - 50


def test_only_texts_with_a_close_sketch_send_their_sets(spark, monkeypatch):
    """Texts that share half of their words meet in buckets, but only two of these are near copies."""
    tables = {}
    monkeypatch.setattr(shingles, "stored", lambda frame, name: tables.setdefault(name, graphs.stored(frame, name)))
    common = [f"c{k}" for k in range(130)]
    texts = {i: " ".join(common + [f"t{i}w{k}" for k in range(70)]) for i in range(12)}
    texts[20] = texts[4] + " more"
    rows = shingles.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: 4 if i == 20 else i for i in texts}
    assert tables["bucket-members"].select("id").distinct().count() > 6
    assert {r["id"] for r in tables["sets"].collect()} == {4, 20}


def test_near_copies_are_compared_once_however_many_buckets_they_share(spark, monkeypatch):
    """Variants of one text share most of their buckets, all with the same first text."""
    tables = {}
    monkeypatch.setattr(shingles, "stored", lambda frame, name: tables.setdefault(name, graphs.stored(frame, name)))
    texts = [(i, " ".join([*(f"c{k}" for k in range(200)), f"v{i}"])) for i in range(60)]
    rows = shingles.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0} and len(rows) == 60
    for name in ("bucket-members", "partners"):
        found = tables[name].select("id").collect()
        assert 59 <= len(found) < 2 * 60, name


def test_eigenvalues_are_numbered_and_exact():
    chance = np.random.default_rng(3)
    turn = np.linalg.qr(chance.standard_normal((12, 12)))[0]
    for spectrum in ([9, 5, 5, 5, 2, 1, 1, 0.1, 0, 0, 0, 0], [4, 4 - 1e-7, 3, *([1e-3] * 9)], [1e6, 1, 1e-3, *([0] * 9)]):
        matrix = (turn * spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.leading_components(matrix, 8)
        wanted = [v for v in spectrum[:8] if v]
        assert np.allclose(values, wanted, rtol=1e-7, atol=1e-9 * spectrum[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-9)
        assert [whitening.count_above(matrix, s) for s in (-1, 0.5, 4.5, 1e7)] == [sum(v > s for v in spectrum) for s in (-1, 0.5, 4.5, 1e7)]


def test_counts_of_a_matrix_without_a_diagonal():
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_rows(spark):
    chance = np.random.default_rng(4)
    made = (chance.standard_normal((400, 6)) @ chance.standard_normal((6, 6)) * 300).astype(int) + 100_000
    made[50:60] = made[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)] + [(None, made[1].tolist(), 1), (7, made[7].tolist(), 1)]
    odd = [(900, None, 1), (901, [1, None, 3, 4, 5, 6], 1), (902, [1, 2], 1), (903, [], 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, n int"), k=4).collect()
    x = np.array([r[1] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * n and {r["n"] for r in got} == {n}
    deviations = {r[0]: sum((n * a - int(s)) ** 2 for a, s in zip(r[1], sums)) for r in rows}
    assert all(r["deviation"] == deviations[r["vec_id"]] for r in got)
    for c in range(4):
        column = {r["vec_id"]: r["whitened"] for r in got if r["component"] == c + 1}
        found = np.array([column[r[0]] for r in rows])
        assert np.allclose(found * np.sign(found[0] * white[0, c]), white[:, c], atol=1e-8)
        assert all(math.isclose(r["explained"], values[::-1][c] / values.sum(), rel_tol=1e-9) for r in got if r["component"] == c + 1)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_empty_tables(spark, odd_docs):
    none = odd_docs.where("doc_id < 0")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical.rank_documents(none, items).count() == lexical.rank_documents(odd_docs, items.limit(0)).count() == 0
    assert shingles.near_duplicates(none).count() == 0
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
