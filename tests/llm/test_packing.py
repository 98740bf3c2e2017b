"""Packing: token ids, cuts and places."""

import os
import random

import numpy as np
import pytest

from trendscope.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


ODD_TEXTS = ["", None, " \n\t ", "It's 3.5, isn't it?!. End.", "É é Straße, İ ΑΣ. x", "a.b, c!. d.\ne,", "<|ENDOFTEXT|> <|endoftext|>.", "x" * 9000, "日本語。テスト, 12."]


def test_word_by_word_ids_equal_those_of_the_whole_text(tokenizer):
    own = packing.WordTokenizer(open(TOKENIZER, encoding="utf-8").read())
    for text in ODD_TEXTS:
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_fullest_finds_the_best_sum():
    chance = random.Random(3)
    for _ in range(200):
        counts = {chance.randint(1, 30): chance.randint(1, 3) for _ in range(5)}
        room = chance.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= room}
        chosen = packing.fullest(counts, room)
        assert sum(x * n for x, n in chosen.items()) == max(sums)
        assert all(n <= counts[x] for x, n in chosen.items())


def test_every_id_lies_in_one_gapless_place(spark, tokenizer):
    texts = ODD_TEXTS + ["word " * n for n in (1, 7, 50, 51, 51, 51, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(packing.tokenized_pieces(docs, TOKENIZER, window=64).cache(), window=64).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64 and sorted(ends) == list(range(len(ends)))
    assert len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenized_pieces(docs, TOKENIZER)).count() == 0
