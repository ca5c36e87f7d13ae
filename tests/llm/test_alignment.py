"""Token alignment against a comparison of all pairs of tokens."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import alignment

DOCS = "doc_id long, text string, block string, pairs int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain(tokenizers, text):
    """Groups as text and all overlapping pairs of ids, or None."""
    a, b = tokenizers
    if not text:
        return None
    letters = alignment._byte_letters()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = (
        [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    )
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return None
    ranges = []
    for tokens in spelled:
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        ranges.append(list(zip([0, *ends], ends, strict=False)))
    links = [(i, j) for i, x in zip(ids[0], ranges[0], strict=True) for j, y in zip(ids[1], ranges[1], strict=True) if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for cut in sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(own, r, strict=True) if start <= s < cut) for own, r in zip(ids, ranges, strict=True)))
        start = cut
    return (len(ids[0]), len(ids[1]), len(groups), ";".join(groups)), links


def test_ids_are_those_of_the_tokenizer(tokenizers):
    vocabulary = alignment.read_vocabulary()
    own = alignment.token_pair(vocabulary, alignment.read_model())
    other = json.loads(vocabulary)
    other["model"]["merges"].reverse()  # ids no longer follow the merges
    slow = Tokenizer.from_str(json.dumps(other))
    every = [chr(c) for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f" a{c}b1{c}2 {c}!" for c in every[i : i + 64]) for i in range(0, len(every), 64)]
    texts += ["<|endoftext|> it's", "ab" * 50_000, " " * 5_000, "DON'T \r\n x"]
    encode = alignment.byte_encoder(json.dumps(other), own.bytes[0])
    for text in texts:
        assert own.first(text) == tokenizers[0].encode(text, add_special_tokens=False).ids
    assert encode("unbelievable words") == slow.encode("unbelievable words", add_special_tokens=False).ids != own.first("unbelievable words")


def test_alignment_equals_all_pairs(spark, tokenizers):
    draw = random.Random(3)
    parts = ["unbelievable", "Größe", "naïve", "  ", "\n\n", "\t", "12,345.67", "<|endoftext|>", "<s>", "<0x41>", "日本語", "🙂", "don't", " ", "a" * 50, "\x1c", " ", "\x00"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " ", "\n"]) for _ in range(30)) for _ in range(40)]
    texts += [None, "", " ", "one", "one", "a ▁ mark", "\n", "trailing  "]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    want = [plain(tokenizers, t) for t in texts]
    assert sum(w is None for w in want) == 3

    got = {r.doc_id: r for r in alignment.align(docs).collect()}
    assert [tuple(got[i])[1:5] for i in range(len(texts))] == [(0, 0, 0, "") if w is None else w[0] for w in want]
    assert [Counter(got[i].links) for i in range(len(texts))] == [Counter() if w is None else Counter((a << 32) + b for a, b in w[1]) for w in want]

    held = Counter(link for w in want if w for link in set(w[1]))
    highest = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    rated = [[] if w is None else w[1] for w in want]
    rows = alignment.with_support(alignment.align(docs).repartition(3)).orderBy("doc_id").select("n_links", "n_best", "count_sum").collect()
    assert [tuple(r) for r in rows] == [(len(x), sum(held[k] == highest[k[0]] for k in x), sum(held[k] for k in x)) for x in rated]


def test_blocks_hold_a_bounded_number_of_links_however_rows_arrive():
    sizes = [3, 0, 4, 9, 1, 1, 30, 0, 2, 7, 1]
    rows = pd.DataFrame({"id": range(len(sizes)), "links": [np.zeros(n, np.int64) for n in sizes]})
    for step in (1, 2, 5, 20):
        blocks = [b["id"].tolist() for b in alignment.link_blocks((rows.iloc[k : k + step] for k in range(0, len(rows), step)), 10)]
        assert blocks == [[0, 1, 2], [3, 4], [5], [6, 7], [8, 9, 10]] or blocks == [[0, 1, 2], [3, 4], [5], [6], [7, 8, 9, 10]]


def test_long_texts(spark, tokenizers):
    text = " ".join(str(random.Random(i).random()) for i in range(60_000))
    docs = spark.createDataFrame([(0, text, "x", 1), (1, "x" * 200_000, "x", 1)], DOCS)
    got = alignment.align(docs).orderBy("doc_id").select("n_a", "n_b").collect()
    a, b = tokenizers
    assert [tuple(r) for r in got] == [(len(a.encode(" " + t, add_special_tokens=False).ids), len(b.encode(t))) for t in (text, "x" * 200_000)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert alignment.with_support(alignment.align(docs)).collect() == []
    nothing = spark.createDataFrame([(1, None, "x", 1)], DOCS)
    assert alignment.with_support(alignment.align(nothing)).select(F.struct("n_links", "count_sum")).first()[0] == (0, 0)
