"""Texts that are worked on in pieces get the same results as texts in one piece."""

import random

import numpy as np
import pytest

from trendscope.llm import languages, near_duplicates

# Made-up words for the test, some in other scripts and some that change their length in lower case.
WORDS = ["alpha", "Beta7", "γάμμα", "ΣΙΓΜΑΣ", "İstanbul", "дельта", "日本語", "x" * 90, "-", "42"]


@pytest.fixture
def texts():
    draw = random.Random(5)
    mixed = ["".join(draw.choice(WORDS) + draw.choice([" ", "\n", ", ", ""]) for _ in range(draw.randint(0, 60))) for _ in range(60)]
    return ["", " ", "a", "7", " a", *mixed, "ab" * 500]


def test_languages_in_pieces(texts, monkeypatch):
    random_numbers = np.random.default_rng(5)
    weights = np.log(random_numbers.random((languages.BUCKETS, 3)) + 0.01).astype(np.float32)
    model = languages.LanguageModel(["a", "b", "c"], weights, random_numbers.random((languages.OTHER_SCRIPT + 1, 3)) > 0.3)
    scripts = languages.script_table()
    whole = [(languages.identify(t, model, scripts), languages.language_spans(t, model, scripts)) for t in texts]
    assert any(len(spans) > 1 for _, spans in whole)
    monkeypatch.setattr(languages, "PIECE", 7)
    for text, ((lang, score), spans) in zip(texts, whole):
        assert languages.identify(text, model, scripts) == (lang, pytest.approx(score, rel=1e-3))
        assert languages.language_spans(text, model, scripts) == spans


@pytest.mark.parametrize("words", [1, 5])
def test_shingles_in_pieces(texts, words, monkeypatch):
    whole = [near_duplicates.ShingleHasher(words).shingles(t) for t in texts]
    monkeypatch.setattr(near_duplicates, "_PIECE", 7)
    hasher = near_duplicates.ShingleHasher(words)
    for text, shingles in zip(texts, whole):
        assert np.array_equal(hasher.shingles(text), shingles)
        found = text.encode().lower().split()
        assert len(shingles) == len({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} - {()})
