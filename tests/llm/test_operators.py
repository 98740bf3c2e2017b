"""The corpus operators against brute force, round trips and held-out labels, with odd rows.

All texts, credentials and benchmark items here are made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendscope.llm import decontamination, exact_search, languages, licenses, near_duplicates, quality, queries, secret_scan, sharding, warc

DOCS = "doc_id long, text string"


def test_secrets():
    text = 'part = "s3cr3tV4lue99"\ndb_password = part\nTOKEN: abc12 password=hunter2hunter AKIA' + "A1" * 8 + " " + "0f" * 12
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text)]
    assert found == [("literal", "s3cr3tV4lue99"), ("assign", "password=hunter2hunter"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert "hunter2" not in secret_scan.redact(text) and "s3cr3t" not in secret_scan.redact(text)
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("plain: words = here") == []


@pytest.mark.parametrize(
    "text",
    [
        'db_pwd: str = "@"',
        "dbPwd: string | null = '@'",
        'db_pwd: Optional[str]="@"',
        "const DB_PWD: &'static str = \"@\";",
        'var dbPwd string = "@"',
        'char db_pwd[32] = "@";',
        'note: db_pwd = "@"',
        'db_pwd = "@\\"\\\\x"',
        "db_pwd" + " " * 40 + '= "@"',
        "db_pwd =\n    '@'",
        'db_pwd = "ab" +\n    "@"',
        'db_pwd = "ab"\n    + "@"',
        "db_pwd = " + '"ab" + ' * 30 + '"@"',
        'part: str = "@"\ndb_pwd: str = part',
        "db_pwd: @=\n",
    ],
)
def test_secrets_in_all_forms_of_assignment(text):
    # The secret is made up for the test.
    assert "s3cr3tV4lue99" not in secret_scan.redact(text.replace("@", "s3cr3tV4lue99"))


def test_assignments_without_secrets():
    # The values are made up for the test.
    for text in ('title: str = "hello-world-1234"\ndb_pwd: str', 'db_pwd != "hello-world-1234"', 'db_pwd = ""\n+title2 = "hello-world-1234"'):
        assert secret_scan.find_secrets(text) == []
    doubled = 'a0 = "s3cr3tV4lue99"\n' + "".join(f"a{i + 1} = a{i} + a{i}\n" for i in range(60)) + "db_pwd = a60"
    assert [doubled[a:b] for _, a, b in secret_scan.find_secrets(doubled)] == ["s3cr3tV4lue99"]


def test_license_templates():
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    templates = [licenses.compile_template(*t) for t in licenses.NOTICES]

    def labels(text):
        return [m[0] for m in licenses.find_licenses(licenses.words_of(text), templates)]

    assert labels(notice.upper()) == labels(notice.replace("/or", "")) == ["isc"]
    assert labels(notice.replace("fee", "charge")) == labels(None) == []
    own = licenses.compile_template("x", "made by {2} for [all] users")
    ends = [own.accepts(licenses.words_of(t), 0) for t in ("made by for users", "Made by A B for all users!", "made by a b c for users")]
    assert ends == [4, 7, None]


def test_usual_license_notices(spark):
    wanted = {
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc-4.0 notice",
        "under a Creative Commons Attribution-Share Alike 3.0 Unported License": "cc-by-sa-3.0 notice",
        "the terms of the Creative Commons Attribution License, which permits": "cc-by notice",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International (CC BY-NC-ND 4.0)": "cc-by-nc-nd-4.0 notice",
        "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0 notice",
        "License: CC-BY-4.0": "cc-by-4.0 name",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1 notice",
        "GNU Affero General Public License, version 3": "agpl-3 notice",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3 notice",
        "version 2 of the GNU General Public License": "gpl-2 notice",
        "GNU GPL v3": "gpl-3 name",
        "LGPLv2.1+": "lgpl-2.1 name",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0 notice",
        "MPL-2.0": "mpl-2.0 name",
        "Apache-2.0": "apache-2 name",
        "the general public, a license to print money": "",
    }
    texts = spark.createDataFrame([(t,) for t in wanted], "text string")
    rows = texts.select("text", licenses.license_matches(F.col("text"), phrases=[]).matches.alias("found")).collect()
    found = {r.text: {f"{m.label} {m.source}" for m in r.found} for r in rows}
    assert {t: w for t, w in wanted.items() if (w and w not in found[t]) or {m.split()[0] for m in found[t]} - {w.split(" ")[0]}} == {}


def test_edit_distance_and_contaminations(spark):
    chance = random.Random(5)
    for _ in range(300):
        item, text = ([chance.choice("abc") for _ in range(n)] for n in (chance.randint(1, 8), chance.randint(0, 12)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row, old = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(old[j - 1] + (a != b), old[j] + 1, row[-1] + 1))
        assert decontamination.Item(0, item, 0).distance(text)[0] == min(row)
    item = " ".join(f"w{i}" for i in range(30))
    texts = [f"so: {item.upper()}.", item.replace("w7 ", "").replace("w20", "other"), item.replace("w7 ", "x ").replace("w2", "y"), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    bench = spark.createDataFrame([(4, item), (5, None), (6, "the")], "item_id long, text string")
    assert {(r.doc_id, r.edits) for r in decontamination.contaminations(docs, bench).collect()} == {(0, 0), (1, 2)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == {2, 3, 4}
    assert decontamination.contaminations(docs, bench.limit(0)).count() == 0


def test_benchmark_items_of_few_words_or_without_spaces(spark):
    items = {1: "水在标准大气压下的沸点是多少摄氏度？", 2: "日本で一番高い山は何ですか", 3: "ประเทศไทยมีกี่จังหวัด", 4: "Solve 3x+5=20", 5: "Name\nit", 6: "..."}
    texts = {
        10: f"问题：{items[1]}答案是一百。",
        11: items[1].replace("标", "正"),
        12: f"さて、{items[2]}？",
        13: f"คำถาม {items[3]} ครับ",
        14: "Algebra.\n\n  solve  3x+5=20. \nThen rest.",
        15: "We solve 3x+5=20 here.\nSolve 3x-5=20",
        16: "name it",
        17: "Name\n\nit?\n...",
        18: "水是多少",
    }
    docs, bench = (spark.createDataFrame(list(d.items()), f"{k} long, text string") for d, k in ((texts, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminations(docs, bench).collect()}
    assert found == {(10, 1, 0), (11, 1, 1), (12, 2, 0), (13, 3, 0), (14, 4, 0), (16, 5, 0), (17, 5, 0)}
    ends = decontamination.ItemFinder(list(items.items()), 0.1).find(texts[14])
    assert ends == {4: (0, 5)}


def test_exact_search(spark):
    chance = np.random.default_rng(2)
    vectors = {i: chance.integers(-3, 4, 3).tolist() for i in range(120)}
    rows = [*vectors.items(), (500, None), (501, [1 << 40, 1 << 40, 0])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    vectors[501] = rows[-1][1]
    got = exact_search.top_matches(df.where("id % 10 = 0"), df, 7).collect()
    want = set()
    for q in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert exact_search.top_matches(df.limit(0), df, 7).count() == 0
    assert exact_search.top_matches(df.where("id = 0"), df.where("id < 3"), 7).count() == 2


def test_near_duplicates(spark):
    chance = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two"]
    for size in (40, 90):
        base = [f"w{chance.randint(0, 400)}" for _ in range(size)]
        for _ in range(40):
            texts.append(" ".join(w if chance.random() > 0.035 else "new" for w in base))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), DOCS), words=2).collect()
    words = [(t or "").lower().split() for t in texts]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()} for w in words]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("kind, slack", [(near_duplicates.COARSE, near_duplicates.LAST_SLACK), (near_duplicates.FINE, near_duplicates.SLACK)])
def test_last_search_rejects_few_similar_pairs(kind, slack):
    samples, bits, share = kind[0], 64 * kind[1], 0.2
    most = int(samples * share + 9 * (samples * share * (1 - share)) ** 0.5)
    ones, limit = np.arange(2 * most + 2), near_duplicates.most_different_bits(1 - share, kind, slack)
    # The distribution of ones after each differing sample flips a bit in both sketches.
    state, rejected = (ones == 0).astype(float), 0.0
    for differing in range(most + 1):
        log_ways = math.lgamma(samples + 1) - math.lgamma(differing + 1) - math.lgamma(samples - differing + 1)
        chance = math.exp(log_ways + differing * math.log(share) + (samples - differing) * math.log(1 - share))
        rejected += chance * state[limit + 1 :].sum()
        for _ in range(2):
            up, down = state * (1 - ones / bits), state * ones / bits
            state = np.append(0, up[:-1]) + np.append(down[1:], 0)
    assert rejected < 1e-6


def test_shards(spark, tmp_path):
    rows = [(i, "x" * (i % 50)) for i in range(300)] + [(1, None), (None, "x"), (7, "same"), (7, "same")]
    docs = spark.createDataFrame(rows, DOCS)
    sharding.write_shards(docs, str(tmp_path / "s"), "doc_id", "text", 4, bucket_bytes=2000)
    got = sharding.slots(spark.read.parquet(str(tmp_path / "s"))).withColumn("grown", sharding.shard_of(F.col("doc_id"), 5)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert all(r.grown in (r.shard, 4) for r in got)
    for shard in range(4):
        own = sorted((r.slot, r.doc_id or 0) for r in got if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and [i for _, i in own] != sorted(i for _, i in own)


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://{'ab'[i % 2]}.example.org/{i % 40}?q#f", f"<p>é{i % 30}</p>") for i in range(100)]
    pages += [(200, None, None), (201, "http://[bad", ""), (202, "no host", "<p>é1</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archive(df, str(tmp_path))
    got = {r.page_id: r for r in warc.find_captures(archive, df).collect()}
    first = {}
    for i, url, html in pages:
        original = first.setdefault(html or "", i)
        assert (got[i].url, got[i].refers_to, got[i].payload_bytes) == (url, None if original == i else original, len((html or "").encode()))
        assert got[i].payload is None if original != i else bytes(got[i].payload).decode() == (html or "")
    one = df.where("page_id = 3").select(F.lit("http://B.example.org:/3?q").alias("url"))
    assert {r.page_id for r in warc.find_captures(archive, one).collect()} == {3, 43, 83}


def test_language_switches():
    chance = np.random.default_rng(1)
    for _ in range(200):
        scores = chance.normal(0, 6, (6, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        totals = scores[np.arange(6), paths].sum(1) - 5 * (np.diff(paths, axis=1) != 0).sum(1)
        labels = languages.label_words(scores, 5)
        assert np.isclose(scores[np.arange(6), labels].sum() - 5 * (np.diff(labels) != 0).sum(), totals.max())


def test_switch_between_two_languages_that_are_not_the_best_single_one():
    assert languages.label_words(np.array([[0, 12, -100], [0, -100, 12]]), 12).tolist() == [1, 2]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    scored = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "12 !?")], DOCS).withColumn("lang", F.lit(None).cast("string"))
    model = languages.train(docs)
    assert [tuple(r.p) for r in docs.select(languages.language_of(F.col("text"), model).alias("p")).collect()] == [("und", 0.0)] * 3
    ranks = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_score(F.col("text"), ranks).alias("s")).collect())


def test_documents_stay_if_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "12 !?"), (4, "水")], DOCS).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 4}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_take_odd_documents(spark, odd, empty):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.withColumn("length", F.lit(1)).withColumn("component_id", F.lit("own"))
    docs = docs.unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.limit(0) if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns
        docs = after.cache()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_benchmark_in_several_blocks(spark, monkeypatch):
    items = [(i if i else None, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so {t}") for i, (_, t) in enumerate(items[:10])] + [(50, "clean"), (51, None)], DOCS)
    monkeypatch.setattr(decontamination.write_items, "__defaults__", (200,))
    assert len(decontamination.write_items(bench)) > 3
    found = decontamination.contaminations(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id or 0) for r in found) == [(i, i) for i in range(10)]
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == {50, 51}
