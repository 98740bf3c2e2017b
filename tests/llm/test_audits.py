"""The audits of sources and filters, and whole-document packing, against plain-Python versions.

All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendscope.llm import filter_interactions, pattern_packing, queries, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def write_tables(spark, folder, docs, labels=()):
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def expected_divergence(docs, least, top):
    terms, held, groups = defaultdict(Counter), Counter(), set()
    for _, text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        terms[lang or "", source or ""].update(words)
        held.update((lang or "", w) for w in set(words))
    rows = []
    for lang in {x for x, _ in groups}:
        kept = [t for (x, t), n in held.items() if x == lang and n >= least]
        own = {s: Counter({t: terms[x, s][t] for t in kept}) for x, s in groups if x == lang}
        whole = sum(own.values(), Counter())

        def p(counts, term):
            return 1 + 1_000_000_000 * (counts[term] + 5) // (sum(counts.values()) + 5 * len(kept))

        for source, counts in own.items():
            pairs = [(-sum(abs(p(counts, t) - p(other, t)) for t in kept), s.encode()) for s, other in own.items() if s != source]
            over = [(p(whole, t) - p(counts, t), t.encode()) for t in kept if counts[t] and p(counts, t) > p(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                rows += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, start=1)]
    return sorted(rows)


def test_sources_are_compared_exactly(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 12)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 300)
    chance = random.Random(5)
    vocabulary = ["Alpha", "beta", "ÄÖ", "ä", "été", "x1y", "the", "THE", "日本", "don't", "z_z", "q\x00r"]
    docs = [(i, " ".join(chance.choices(vocabulary, k=chance.randint(0, 12))), chance.choice(["en", "fr", None]), chance.choice(["a", "b", "é", "B", None])) for i in range(150)]
    docs += [(900, None, "xx", "a"), (901, "", "xx", None), (902, "only here", "yy", "a"), (903, "the " * 5000, "en", "a"), (903, "the the", "en", "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").withColumn("term", F.lit(1)).repartition(3)
    for least, top in ((5, 3), (1, 50)):
        assert sorted(map(tuple, source_divergence.source_divergence(table, least, top).collect())) == expected_divergence(docs, least, top)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_source_vocabulary_query(spark, tmp_path):
    docs = [(i, f"common word{i % 2} rare{i}", "en", f"s{i % 3}") for i in range(90)]
    found = queries.source_vocabulary(spark, write_tables(spark, tmp_path, docs))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected_divergence(docs, 30, 50)


def expected_audit(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    first, facts = {}, []
    for doc_id, text, _, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, _, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and text in first and first[text] < doc_id,
        }
        facts.append((source or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    rows = []
    for part in {f[0] for f in facts}:
        own, removed_by = [f for f in facts if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, start=1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                removed_by[name] += len(gone)
                fails = sum(name in f[1] for f in own)
                rows.append([part, "".join(order), step, len(left), len(gone), fails - len(gone), sum(f[1] == {name} for f in own), sum(f[2] for f in gone), sum(f[3] for f in gone), name])
        for row in rows:
            if row[0] == part:
                row[-1] = removed_by[row[-1]]
    return sorted(map(tuple, rows))


def test_filter_audit_query(spark, tmp_path):
    chance = random.Random(6)
    words = ["plain", "word", "Capital", "LOUD", "a|b", "10%", "é", "x y", "\t", "\x0b\x0c"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(chance.choices(words[: chance.choice([7, 70])], k=chance.choice([0, 5, 49, 50, 51, 90]))) for _ in range(60)]
    texts += [" ".join(words[10:]), " ".join(words[10:]).upper(), None, "", " \n"]
    docs = [(i, chance.choice(texts), "en", chance.choice(["a", "b", None])) for i in range(300)]
    docs += [(None, texts[0], "en", "a"), (None, "nowhere else", "en", "a"), (7, texts[0], "en", "b"), docs[5]]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 300, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    found = queries.filter_audit(spark, write_tables(spark, tmp_path, docs, labels))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == expected_audit(docs, labels)


def test_orders_through_every_state():
    reaching, leaving = filter_interactions.path_counts(4)
    assert (reaching * leaving)[[0, 15]].tolist() == [24, 24]
    for size in range(5):
        assert sum((reaching * leaving)[s] for s in range(16) if s.bit_count() == size) == 24


def test_no_rows_to_audit(spark, tmp_path):
    assert queries.filter_audit(spark, write_tables(spark, tmp_path, [])).count() == 0


def test_non_negative_fit_meets_its_optimality_conditions():
    random = np.random.default_rng(4)
    for _ in range(30):
        a, b = random.integers(0, 3, (6, 15)).astype(float), random.normal(size=6) * 9
        x = pattern_packing.non_negative_fit(a, b)
        gain = a.T @ (b - a @ x)
        assert (x >= 0).all() and gain.max() < 1e-6 and abs(gain @ x) < 1e-6


@pytest.mark.parametrize("window", [7, 64, 4096])
def test_planned_places_hold_every_document_once(window):
    chance = random.Random(window)
    for few in (1, 3, 40, 400):
        histogram = Counter(min(window, 1 + int(chance.expovariate(4 / window))) for _ in range(few * 5))
        slots, sequences = pattern_packing.plan(histogram, window)
        used, by_length = defaultdict(list), defaultdict(list)
        for slot in slots:
            by_length[slot.length].append(slot)
        for length, own in by_length.items():
            own.sort()
            for slot, end in zip(own, [s.rank for s in own[1:]] + [histogram[length]]):
                for i in range(end - slot.rank):
                    used[slot.sequence + i // slot.each].append((slot.offset + i % slot.each * length, length))
        assert Counter(length for own in used.values() for _, length in own) == histogram
        for own in used.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= window
        assert sorted(used) == list(range(sequences))
        # No two sequences could be joined, and many documents fill theirs almost completely.
        fill = sorted(sum(length for _, length in own) for own in used.values())
        assert len(fill) < 2 or fill[0] + fill[1] > window
        assert few < 400 or sequences <= -(-sum(k * n for k, n in histogram.items()) // window) * 1.01 + 1


def test_whole_packed_documents_query(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "a b c", "word " * 4095, "word " * 4096, "Naïve CAFÉ, isn't it? " * 3000, "x" * 5000] + ["some words here " * n for n in range(1, 40)]
    docs = [(i, text, "en", "s") for i, text in enumerate(texts)]
    found = queries.whole_packed_documents(spark, write_tables(spark, tmp_path, docs))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows, want = found.collect(), []
    for doc_id, text, _, _ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            want.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == want
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)
