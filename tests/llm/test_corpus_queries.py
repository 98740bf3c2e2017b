"""The corpus queries' results, column by column, against plain-Python versions.

All texts, pages and credentials are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from trendscope.llm import queries

FRAGMENTS = [
    "token = 'abcdef123456'", "password: hunter2", "API-KEY = short", "api_key=\"x.y/z+12==\"", "SECRET:abc", "AKIA" + "Q7" * 9, "AKIAQ7",
    "0123456789abcdef" * 2, "é İ 日本", "released under the MIT license", "Apache License, Version 2.0", "CC BY-NC", "cc by-nc-nd", "plain words follow", "\n\n", "\t",
]


def made_texts():
    chance = random.Random(11)
    texts = [None, "", " \n", "x", "the same text twice " * 3, "the same text twice " * 3]
    return texts + [" ".join(chance.choices(FRAGMENTS, k=chance.randint(1, 12))) for _ in range(120)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = [(i * 3, text, chance, "s") for i, (text, chance) in enumerate(zip(made_texts(), ["en", None] * 100))]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return str(folder), [(doc_id, text) for doc_id, text, _, _ in docs]


def test_secrets(spark, tables):
    folder, docs = tables
    patterns = {
        "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    rows = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(rows) == len(docs)
    counts = Counter()
    for doc_id, text in docs:
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(patterns.items()):
            spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        row, own = rows[doc_id], Counter(kind for _, _, kind, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (own["assign"], own["access"], own["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s.split(":")[0] in patterns] == listed
        counts += own
    assert min(counts.values()) > 5


def test_licenses(spark, tables):
    folder, docs = tables
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rows = {r.doc_id: r for r in queries.document_licenses(spark, folder).collect()}
    for doc_id, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        row = rows[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.labels) == (row.score > 0)


def test_near_duplicates(spark, tables):
    folder, docs = tables
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [(d, len(s), group[d], group[d] == d) for d, s in sorted(sets.items())]


def test_packed_pieces(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    folder, docs = tables
    ids = {doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for doc_id, text in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        part = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[row.doc_id]))
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans, length in [(sorted(pieces[d]), len(own)) for d, own in ids.items()] + [(sorted(s), None) for s in sequences.values()]:
        end = 0
        for start, size in spans:
            assert start == end and size > 0
            end += size
        assert end == length if length else end <= 2048


def test_shards(spark, tables):
    folder, docs = tables
    rows, texts, slots = queries.sharded_documents(spark, folder).collect(), dict(docs), defaultdict(list)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert row.grown_shard in (row.shard, queries.SHARDS)
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(queries.SHARDS))


def test_archived_pages(spark, tmp_path):
    payloads = [None, "", "<p>é</p>", "<p>one</p>", "<p>é</p>", "<p>two</p>" * 5000, "<p>é</p>", ""]
    pages = [(i + 5, f"http://a.example/{i % 3}" if i != 4 else None, html) for i, html in enumerate(payloads)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    first, want = {}, []
    for page_id, _, html in pages:
        data = (html or "").encode()
        original = first.setdefault(data, page_id)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id, len(data), digest, "response" if original == page_id else "revisit", None if original == page_id else original))
    assert sorted(tuple(r)[:5] for r in queries.archived_pages(spark, str(tmp_path)).collect()) == want


def test_nearest_vectors(spark, tmp_path):
    chance = random.Random(2)
    vectors = [(i, [round(chance.uniform(-1, 1), 2) for _ in range(4)]) for i in range(250)] + [(300, None), (301, [1.0, None, 0.0, 0.0]), (400, [math.nan, 0.0, 0.0, 0.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors[:250]}
    want = []
    for query in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_vectors(spark, str(tmp_path)).collect()) == want
