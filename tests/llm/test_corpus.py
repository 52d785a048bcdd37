"""The corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tapeline.llm import fingerprints, mixing, pieces, privacy, quality, quotes, shards, tokens, toxicity, vectors
from tapeline.llm.graphs import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard string, measures string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, very long and repeated ones, with columns that operators also use."""
    random.seed(4)
    words = ["the", "of", "Tree", "tree", "river", "é", "日本", "#", "a|b", "\n", "  ", "\t", "x@y.zz", "1.2.3.4", "+1 (559) 555-3817"]
    texts = [" ".join(random.choices(words, k=random.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n\t ", "one", "one two", texts[3], texts[3], "long " * 30_000, "z" * 50_000]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no key", "s1", None, None)], SCHEMA).cache()


def test_quality_measures(odd_docs):
    for row in quality.measure(odd_docs).collect():
        text = row["text"] or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        covered = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        got = row["measures"]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_quality_filter_keeps_what_the_verdict_says(odd_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == quality.judge(odd_docs).where("kept").count() > 0


def test_fingerprint_groups(odd_docs):
    rows = fingerprints.near_copies(odd_docs).collect()
    marks = {}
    for row in odd_docs.collect():
        words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row["text"] or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
        marks[row["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert all(row["fingerprint"] % 2**64 == marks[row["doc_id"]] for row in rows)
    group = {i: i for i in marks if i is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (marks[a] ^ marks[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    left = [r["doc_id"] for r in fingerprints.drop_near_copies(odd_docs).collect()]
    assert sorted(i for i in left if i is not None) == sorted(set(group.values()))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r["id"]: r["root"] for r in got} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_private_spans_and_redaction(spark, odd_docs):
    model = privacy.fit(odd_docs)
    for row in privacy.private_spans(odd_docs, model).collect():
        for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}")):
            assert [tuple(s) for s in row["spans"][kind]] == [m.span() for m in re.finditer(pattern, row["text"])]
    texts = ["mail a.b@c.de now", "nothing", None, 'token = "0123456789abcdef0123456789abcdef01234567"']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = [r["text"] for r in privacy.redact(docs, privacy.fit(docs)).orderBy("doc_id").collect()]
    assert cleaned == ["mail [email] now", "nothing", None, 'token = "[secret]"']


def test_credentials_written_as_name_and_value(spark):
    """All credentials are made up for the test."""
    value = "04deb19c7f3a5e6204deb19c7f3a5e6204deb19c"
    forms = ["api_key={}", "PASSWORD={}", "see https://example.org/a?token={}&page=2", "production_service_api_key={}", 'token = "{}"']
    texts = [form.format(value) for form in forms] + ["build-2024-release-notes/part-17 is out"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = [r["text"] for r in privacy.redact(docs, privacy.fit(docs)).orderBy("doc_id").collect()]
    assert cleaned == [form.format("[secret]") for form in forms] + texts[len(forms):]


def test_shards_are_even_and_stable(odd_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = shards.fill(names), shards.fill(names[:-1])
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.25 * len(before)
    placed = shards.place(odd_docs, names)
    assert placed.count() == odd_docs.count()
    assert placed.where("shard is null or shard = 'old'").count() == 0


def test_replies_follow_quotes(spark):
    """Made-up messages."""
    rows = [(1, 0, "a", "Shall we meet?\nOn Monday?"), (1, 1, "b", "> Shall we meet?\n> On Monday?\nTuesday is better."),
            (1, 2, "a", "> > Shall we meet?\n> Tuesday  is BETTER.\nFine."), (1, 3, "c", "Something else"),
            (1, None, "c", None), (2, 1, "d", "> On Monday?\nwho said that")]
    got = quotes.link(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r["conv_id"], r["turn"]): (r["reply_to"], r["thread"], r["text"]) for r in got.collect()}
    assert found == {(1, 0): (None, 0, rows[0][3]), (1, 1): (0, 0, "Tuesday is better."), (1, 2): (1, 0, "Fine."),
                     (1, 3): (None, 3, "Something else"), (1, None): (None, None, None), (2, 1): (None, 1, "> On Monday?\nwho said that")}


def test_frequent_lines_lead_to_their_latest_writer(spark):
    """Made-up messages."""
    texts = ["Lunch?", "Yes.", "And dinner?", "Yes.", "> Yes.\nGood.", "> Good.\nYes.", "> Yes.\nSee you."]
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    got = quotes.link(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["turn"]: r["reply_to"] for r in got.collect()} == {0: None, 1: None, 2: None, 3: None, 4: 3, 5: 4, 6: 5}


def test_rewrapped_and_deeper_quotes_link(spark):
    """Made-up messages; what turn 2 of the second conversation answers is missing."""
    long = "Hello all,\nThe train to the coast leaves at nine and we should meet at the station a little before that"
    wrapped = "> Hello all,\n> The train to the coast leaves at nine and we\n> should meet at the station\nFine."
    rows = [(1, 0, "a", long), (1, 1, "b", "Hello all,\nI am late."), (1, 2, "c", wrapped),
            (2, 0, "a", "Who has the key?"), (2, 2, "a", "> > Who has the key?\n> Ask Kim.\nKim has no key."),
            (3, 0, "a", "One\nTwo"), (3, 1, "b", "One"), (3, 2, "b", "Two"), (3, 3, "c", "> One\n> Two\nThree"),
            (4, 0, "a", "明日の朝九時に駅で会いましょう"), (4, 1, "b", "> 明日の朝九時に\n> 駅で会い\nはい")]
    got = quotes.link(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r["conv_id"], r["turn"]): (r["reply_to"], r["thread"]) for r in got.collect()}
    assert found == {(1, 0): (None, 0), (1, 1): (None, 1), (1, 2): (0, 0), (2, 0): (None, 0), (2, 2): (None, 0),
                     (3, 0): (None, 0), (3, 1): (None, 1), (3, 2): (None, 2), (3, 3): (0, 0), (4, 0): (None, 0), (4, 1): (0, 0)}


def test_text_that_quotes_nothing_in_the_conversation_stays(spark):
    """Made-up messages."""
    question, prompt = "How do I print a number in Python?", ">>> print(1)\n1"
    book = "> It was a bright cold day in a made-up book\nas they say"
    texts = [question, f"> {question}\n>\nLike this:\n{prompt}", book, "> Like this:\n> > How do I print\n> > a number in Python?\nThanks"]
    got = quotes.link(spark.createDataFrame([(1, i, "a", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string"))
    assert [r["text"] for r in got.orderBy("turn").collect()] == [question, f"Like this:\n{prompt}", book, "Thanks"]


def test_messages_that_repeat_a_turn_keep_what_only_one_of_them_quotes(spark):
    """Made-up messages."""
    rows = [(1, 0, "a", "Hello there"), (1, 1, "b", "> Hello there\nHi"), (1, 1, "b", "> from a made-up book\nHi")]
    got = quotes.link(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["turn"], r["reply_to"], r["text"]) for r in got if r["turn"]) == [
        (1, 0, "> from a made-up book\nHi"), (1, 0, "Hi")]


def test_reply_order_of_long_threads(spark, monkeypatch):
    """Made-up messages: each answers a random earlier one, or none."""
    monkeypatch.setattr(quotes, "PIECE", 7)
    chance = random.Random(3)
    own = ["".join(chance.choices("abcdefgh", k=12)) for _ in range(90)]
    parents = [chance.choice([None, i - 1, i - 1, i - 1, chance.randrange(i)]) if i else None for i in range(90)]
    rows = [(c, i, "a", own[i] if p is None else f"> {own[p]}\n{own[i]}") for c in (1, 2) for i, p in enumerate(parents)]
    starts = {}
    for i, p in enumerate(parents):
        starts[i] = i if p is None else starts[p]
    order = sorted(range(90), key=lambda i: (starts[i], i))
    got = quotes.link(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["position"], r["turn"], r["reply_to"], r["thread"], r["text"]) for r in got} == {
        (c, n, i, parents[i], starts[i], own[i]) for c in (1, 2) for n, i in enumerate(order, 1)}


def test_stop_words_only_count_where_they_are_known(spark):
    """Made-up prose and word salad."""
    texts = {
        "russian": "Утром мы вышли из дома и долго шли вдоль реки, потому что мост был закрыт на ремонт. ",
        "greek": "Το πρωί φύγαμε από το σπίτι και περπατήσαμε πολλή ώρα δίπλα στο ποτάμι, γιατί η γέφυρα ήταν κλειστή. ",
        "japanese": "朝 家 を 出て 川沿い を 長く 歩きました 橋 が 工事 で 閉まって いた から です ",
        "english": "We left the house in the morning and walked along the river for a long time, since the bridge was closed. ",
        "salad": "table river window garden yellow market bridge summer paper silver mountain kitchen letter winter orange ",
    }
    frame = spark.createDataFrame([(k, t * 5) for k, t in texts.items()], "doc_id string, text string")
    rules = tuple(r for r in quality.PROSE_RULES if r.name == "stop_words")
    assert {r["doc_id"] for r in quality.measure(frame).where(quality.passes(rules)).collect()} == set(texts) - {"salad"}


def test_other_spaces_split_texts_and_long_pieces_are_forgotten():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), tokens.PieceCounter(path)
    chance = random.Random(1)
    parts = ["a", "!", "été", " ", "  ", "\u00a0", "\u2003", "\x1c", "\x85", "\n", "\t ", "7", "'s", "\u3000", "z" * 90]
    texts = ["".join(chance.choices(parts, k=30)) for _ in range(3000)]
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert max(map(len, counter.known)) <= tokens.REMEMBERED_CHARS


def test_repeated_vectors_do_not_crowd_out_others(spark):
    rows = [(i, [20 - i, 1]) for i in range(20)]
    got = vectors.top_products(spark.createDataFrame([*rows, *rows, *rows], "vec_id long, vector array<long>"), F.col("vec_id") == 0, 5)
    assert [(r["rank"], r["vec_id"]) for r in got.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 300)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 7)
    made = np.random.default_rng(2).integers(-9, 9, (900, 6))
    made[100:400] = made[0]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(None, [1] * 6), (950, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in vectors.top_products(frame, F.col("vec_id") % 50 == 0, 5).collect()}
    expected = set()
    for q in range(0, 900, 50):
        best = sorted((-int(made[q] @ made[i]), i) for i in range(900) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected


def test_vector_search_over_shards_in_different_partitions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 30)
    made = np.random.default_rng(3).integers(-(10**8), 10**8, (200, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, vector array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in vectors.top_products(frame, F.col("vec_id") % 50 == 0, 5).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = set()
    for q in range(0, 200, 50):
        best = sorted((-int(made[q] @ made[i]), i) for i in range(200) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected


def test_piece_ids_are_the_librarys_and_decode_back(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = tokens.tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in pieces.encode(odd_docs, path).collect():
        assert row["ids"] == library.encode(texts[row["doc_id"]]) and row["restored"]


def test_token_counts_are_the_librarys(odd_docs):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in tokens.token_counts(odd_docs, path).collect():
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]], add_special_tokens=False).ids)


def test_mixing_loses_nothing_and_meets_its_goal(odd_docs, spark):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.distinct().count() == odd_docs.distinct().count()
    order = [r["doc_id"] for r in mixing.mix(odd_docs, mixing.Goal(repeats=3.0)).collect()]
    assert len(order) > odd_docs.count() and sum(a == b for a, b in zip(order, order[1:])) <= 2  # rows that the table repeats
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    weights = [r["weight"] for r in mixing.weights(sources, mixing.Goal(entropy=0.8, repeats=None)).collect()]
    assert abs(sum(weights) - 1) < 1e-9
    assert abs(-sum(w * math.log(w) for w in weights) / math.log(3) - 0.8) < 1e-4


def test_unseen_misspellings_score_high():
    """Made-up texts: harmless stand-ins play the toxic words."""
    random.seed(6)
    plain = ["".join(random.choices("abcdeghilmnorst", k=random.randint(2, 9))) for _ in range(400)]
    bad = lambda: random.choice(["grumblefish", "snorkwobble"]) + random.choice(["", "s", "er", "ing", "y"])
    text = lambda toxic: " ".join([*random.choices(plain, k=40), *([bad(), bad(), bad()] if toxic else [])])
    labels = [i % 3 == 0 for i in range(300)]
    model = toxicity.train([text(t) for t in labels], labels)
    scores = model.scores([text(False), text(False) + " grumblefishh snorkwobbble grumblefisch", ""], {})
    assert scores[1] > 0.3 > scores[0] and 0 <= scores[2] <= 1


def test_empty_tables(odd_docs):
    none = odd_docs.where("doc_id < 0")
    assert quality.keep_good(none).count() == fingerprints.drop_near_copies(none).count() == mixing.mix(none).count() == 0
    assert privacy.redact(none, privacy.fit(none)).count() == shards.place(none, ["a"]).count() == 0
    assert pieces.encode(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
