"""Corpus operators against brute force, on small rows that hold nulls, repeats, ties and odd texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import embedding_dedup, encoding, exact_dedup, mixing, ngram_join, personal_data, quality, secrets, token_counts, toxicity
from carelake.llm.pieces import pieces, read_model
from carelake.llm.shingles import shingle_set, word_hashes
from carelake.llm.tables import in_training_part, settled

DOCS = "doc_id long, text string, component string, n int"  # the last two clash with names used inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCS)


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def lowest(ids, links):
    """Smallest id that links reach from each id."""
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def corpus():
    base = words(1, 120)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(3, 110, 9)]
    return [None, "", " \t\n", "one two", "ONE\ttwo", "one two three", *near, near[0], " ".join(base[:90] + words(2, 30)), " ".join(words(3, 4000))]


def near_copies(texts):
    """Size of each text's shingle set and its smallest connected text, from all pairs."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = lowest(range(len(sets)), links)
    return {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark, corpus):
    got = ngram_join.near_duplicates(docs(spark, corpus)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_copies(corpus)


def test_a_crowd_around_the_threshold_meets_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_BLOCK", 5)
    monkeypatch.setattr(ngram_join, "_TOGETHER", 40)
    monkeypatch.setattr(ngram_join, "_PAIRS", 7)
    draw, base, texts = random.Random(8), words(8, 100), []
    for _ in range(90):
        text = list(base)
        for at in draw.sample(range(100), draw.randint(1, 5)):
            text[at] = f"new{draw.randrange(40)}"
        texts.append(" ".join(text))
    want = near_copies(texts)
    assert 3 < len({low for _, low in want.values()}) < 80
    got = ngram_join.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert ngram_join.near_duplicates(docs(spark, texts).limit(0)).isEmpty()


@pytest.mark.parametrize("size", [1 << 20, 3 << 20, (5 << 19) + 7])
def test_a_word_of_any_length_is_one_word(size):
    long = "abcdefg" * (size // 7) + "x" * (size % 7)
    alone, among = word_hashes(long), word_hashes(f"one {long} two {long}")
    assert len(alone) == 1 and len(among) == 4
    assert alone[0] == among[1] == among[3] != word_hashes(long[:-1] + "y")[0]


def test_exact_duplicates_keep_the_longest_then_the_first(spark):
    texts = ["a b", "ab", " a b", "c", None, "", "\n"]
    got = exact_dedup.exact_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True), 4: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True),
    }
    assert {r.text_sha256 for r in got if r.doc_id == 0} == {hashlib.sha256(b"ab").hexdigest()}


def test_texts_whose_hashes_clash_stay_apart(spark):
    texts = [*"abcab", "a a", None]
    plain, clashing = (exact_dedup.exact_duplicates(docs(spark, texts), **how) for how in ({}, {"content_hash": lambda c: F.lit("same")}))
    assert sorted(plain.collect()) == sorted(clashing.collect())


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + draw.normal(scale=0.25, size=12)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 12, 0), (203, [float("nan")] * 12, 0), (204, rows[0][1], None), (205, [None] * 12, 0)]
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:121]]
    links = [(a, b) for (a, x, k), (b, y, m) in itertools.combinations(usable, 2) if k == m and x @ y >= 0.93]
    want = lowest([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_near_duplicates(table).collect()}
    assert links and got == {i: (sum(i in pair for pair in links), low, low == i) for i, low in want.items()}


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers.
    text = "é𝄞 ann@mail.example.com, 10.0.0.7 and 999.1.1.1; 4111 1111 1111 1111, 4111111111111112; +1 (555) 010-9999 a@b.c_d@e.f"
    found = personal_data.personal_data(docs(spark, [text, None, ""])).collect()
    got = [(s.kind, text[s.start : s.end]) for s in found[0].found if s.strict]
    assert got == [
        ("email", "ann@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert [r.found for r in found[1:]] == [[], []]


def test_votes_that_agree_are_trusted():
    chance = personal_data.estimate_votes({(1, 1, 1): 80, (0, 1, 1): 10, (0, -1, -1): 60, (1, 1, 0): 30})
    assert chance[0, 1, 1] > 0.9 > 0.1 > chance[0, -1, -1]


def test_secrets_are_told_from_long_words(spark):
    # Made-up keys.
    draw = random.Random(3)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [f'see incomprehensibilities and 1234567890123456 token = "{k}" here' for k in keys] + [None, ""]
    table = docs(spark, texts).withColumn("source", F.lit("a"))
    got = secrets.find_secrets(table).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.end]) for r in got) == list(enumerate(keys))
    assert secrets.find_secrets(table.limit(0)).isEmpty()


def test_assigned_secrets_are_found_whole(spark):
    # Made-up passwords and keys.
    draw = random.Random(5)
    short = ["hV7!kq2$", "x9.Rt@4z-Lm2", "p4ss w0rd! 88", "Zk3&vb'8Qe", "correct1horse!battery2staple"]
    forms = ["password = {}", "password: {}, then", 'passwd="{}"', "{{'secret': '{}'}}", "see (token={})."]
    texts, want = [], []
    for secret in short:
        for form in forms:
            if (" " in secret and not re.search("[\"']{}", form)) or ("'" in secret and "'{}" in form):
                continue  # such a value needs other quotes
            texts.append("some incomprehensibilities, " + form.format(secret))
            want.append(secret)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts += [f'incomprehensibilities token = "{k}"' for k in keys] + ["the password: required for incomprehensibilities, tokens: 512"] * 5
    got = secrets.find_secrets(docs(spark, texts), path_col=None).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.end]) for r in got) == list(enumerate(want + keys))


def test_mixing_meets_the_weights(spark):
    texts = ["the house with white windows"] * 60 + ["größere Häuser für schöne Bäume"] * 20 + [None, ""]
    table = docs(spark, texts)
    labelled = table.where("doc_id % 3 = 0 AND doc_id < 80").select("doc_id", F.when(F.col("doc_id") < 60, "en").otherwise("de").alias("domain"))
    rates = mixing.mixing_rates(table, labelled, {"en": 0.5, "de": 0.5}).collect()
    tokens = {d: sum(r.rate * r.n_tokens * r.shares[d] for r in rates) for d in ("en", "de")}
    assert tokens["en"] == pytest.approx(tokens["de"], rel=0.005)
    assert min(r.rate for r in rates) >= 0.99
    assert mixing.mixing_rates(table.limit(0), labelled).isEmpty()


def test_capitals_tell_the_language_too(spark):
    table = docs(spark, ["größere Häuser, où êtes", "GRÖßERE HÄUSER, OÙ ÊTES"])
    small, capital = (r.n for r in table.select(mixing.letter_counts(F.col("text")).alias("n")).collect())
    assert small == capital and sum(small) > 0


def test_encoding_spells_the_texts_and_counts_agree(spark):
    draw = random.Random(4)
    giant = "".join(draw.choice("theinander é\n") for _ in range(90_000))
    texts = ["", "Hello  world ", "\ttab\n", "日本語 🙂", giant, giant, "x" * 40_000]
    table = docs(spark, [*texts, None])
    got = {r.doc_id: r for r in encoding.decode(encoding.encode(table)).collect()}
    assert [got[i].decoded for i in range(len(texts))] == texts
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table).collect()}
    assert counts == {i: len(r.ids) for i, r in got.items()}
    own = pieces(read_model())
    assert got[4].ids == own.encode(own.normal(giant))


def test_ids_of_long_chunks_leave_one_chunk_at_a_time():
    own, text = pieces(read_model()), "other strands " * 300
    batch = pd.DataFrame({"hash": [b"a"] * 40, "chunk": range(40), "text": text, "size": len(text), "entry": 0, "leave": 0})
    frames = list(encoding.traced_chunks(own, iter([batch])))
    assert [list(f["chunk"]) for f in frames] == [[k] for k in range(40)]
    assert all(f["ids"][0].dtype == np.int32 and f["ids"][0].tolist() == own.encode(text) for f in frames)


def small_vocabulary(folder, kind):
    """Path of a model that is trained on made-up words."""
    path = str(folder / kind)
    draw = random.Random(8)
    stems = ["the", "in", "and", "er", "other", "here", "inner", "strand", "s"]
    lines = [" ".join("".join(draw.choices(stems, k=draw.randint(1, 4))) for _ in range(12)) for _ in range(600)]
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_prefix=path, model_type=kind, vocab_size=600, hard_vocab_limit=False,
        byte_fallback=True, normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    return f"{path}.model"


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
def test_ids_and_counts_are_those_of_the_model(spark, tmp_path, kind):
    path = small_vocabulary(tmp_path, kind)
    draw = random.Random(6)
    texts = ["".join(draw.choice("theinanders  é\n") for _ in range(n)) for n in (*range(1, 200, 3), 70_000)]
    texts += ["other strands and inner hands", "  two  spaces ", "日本語 🙂\t", "", "theinander" * 5000]
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    want = {i: own.encode(t) for i, t in enumerate(texts)}
    table = docs(spark, texts)
    assert {r.doc_id: r.ids for r in encoding.encode(table, model_path=path).collect()} == want
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table, model_path=path).collect()} == {i: len(ids) for i, ids in want.items()}


def test_chunks_combine_to_the_best_cut(tmp_path):
    own, draw = pieces(read_model(small_vocabulary(tmp_path, "unigram"))), random.Random(9)
    for _ in range(40):
        text = own.normal("".join(draw.choice("theinanders") for _ in range(draw.randrange(1, 300))))
        parts = list(encoding.chunks(own, text, 40))
        states = encoding.boundary_states([encoding.transfer(own, *part[1:]) for part in parts])
        ids = [i for (_, t, size, _), a, b in zip(parts, states, states[1:], strict=False) for i in own.encode(t[a : size + b])]
        assert "".join(map(own.model.id_to_piece, ids)) == text
        best = own.forward(text, 0, len(text))[0][-1]
        assert sum(map(own.model.get_score, ids)) == best


@pytest.mark.parametrize("module, score, column", [(toxicity, toxicity.score_toxicity, "toxic"), (quality, quality.score_quality, "quality")])
def test_scores_hold_on_labels_not_learned_from(spark, module, score, column):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    table = table.join(labels.select("doc_id"), "doc_id", "left_semi")
    scored = score(table, labels.where(in_training_part("doc_id")))
    held = scored.join(labels.where(~in_training_part("doc_id")), "doc_id").select("predicted", column).collect()
    right = sum(p == y for p, y in held) / len(held)
    assert right > 0.96
    odd = score(docs(spark, [None, "", "fine"]), labels.limit(0)).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_a_word_of_few_toxic_examples_counts(spark):
    # Made-up insults; "grobian" and the harmless "grobianism" begin alike.
    draw = random.Random(2)
    plain = ["table", "window", "garden", "river", "grobianism", "letter"]
    texts = [" ".join(draw.choices(plain, k=6)) for _ in range(100)]
    texts += [" ".join([*draw.choices(plain, k=5), "grobian" if k < 7 else "idiot"]) for k in range(100)]
    texts += ["river garden grobian letter", "river garden grobianism letter"]
    table = docs(spark, texts)
    labels = table.where("doc_id < 200").select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, labels).where("doc_id >= 200").collect()}
    assert (got[200].predicted, got[201].predicted) == (1, 0)
    assert set(got[200].evidence) <= set(range(100, 107))


def test_shingle_counts_are_exact_and_small(spark):
    texts = [" ".join(f"w{k % 7}-{i}" for i in range(40)) for k in range(300)]
    counts = ngram_join._shingle_counts(docs(spark, texts).repartition(3))
    want = np.zeros(len(counts), np.int64)
    for text in texts:
        np.add.at(want, ngram_join._bucket(shingle_set(text)), 1)
    assert (counts == want).all()
    assert counts.nbytes <= 2 * len(counts)  # every task gets them


def test_words_are_runs_of_letters():
    for text in ["It's 2x_Fine, x9y\tEND", "Größe—ÉTÉ x²y 12é3 İx", "中文 字،كلمة ٣c", "a\u00a0b\u2028c\x1fd", "", None]:
        assert toxicity._word_list(text) == re.findall(r"[^\W\d_]+", (text or "").lower())


@pytest.mark.parametrize("common", [0, 20])
def test_common_words_are_added_up_for_many_texts_at_once(monkeypatch, common):
    monkeypatch.setattr(toxicity, "_COMMON", common)
    draw = np.random.default_rng(5)
    index = toxicity.ExampleIndex({str(k): k for k in range(90)}, draw.random(90), np.zeros(400, int), np.arange(400), np.zeros(1), np.zeros(1))
    vectors = [index.vector({str(k): 1 for k in draw.zipf(1.3, 9) % 90}) for _ in range(400)]
    index.post(vectors)
    rows = np.zeros((400, 90))
    for row, (terms, x) in zip(rows, vectors, strict=True):
        row[terms] = x
    for k, part in enumerate(index.common(vectors)):
        near, _ = index.nearest(vectors[k], common=part)
        assert near == pytest.approx(np.sort(rows @ rows[k])[::-1][: toxicity.NEIGHBOURS])


def test_nearest_examples_equal_all_pairs():
    draw = np.random.default_rng(4)
    index = toxicity.ExampleIndex({str(k): k for k in range(300)}, draw.random(300), np.zeros(500, int), np.arange(500), np.zeros(1), np.zeros(1))
    texts = [{str(k): int(n) for k, n in zip(draw.zipf(1.3, 9) % 300, draw.integers(1, 5, 9), strict=True)} for _ in range(500)]
    vectors = [index.vector(t) for t in texts]
    index.post(vectors)
    rows = np.zeros((500, 300))
    for row, (terms, x) in zip(rows, vectors, strict=True):
        row[terms] = x
    for k, vector in enumerate(vectors):
        want = rows @ rows[k]
        want[k] = 0
        near, at = index.nearest(vector, skip=k)
        assert near == pytest.approx(np.sort(want)[::-1][: toxicity.NEIGHBOURS])
        assert want[at[near > 0]] == pytest.approx(near[near > 0])


def test_long_texts_reach_python_functions_in_small_batches(spark):
    def held(batches):
        for batch in batches:
            yield pd.DataFrame({"length": [int(batch["text"].str.len().sum())]})

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    lengths = [r["length"] for r in settled(texts.mapInPandas(held, "length long")).collect()]
    assert sum(lengths) == 2000 * 10_000
    assert max(lengths) < 5 << 20


def test_the_pipeline_keeps_one_of_each_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
    encoded = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in encoded.select("doc_id").distinct().collect()} == ids
    assert 0 < len(ids) <= table.count()
