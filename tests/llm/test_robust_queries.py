"""Empty tables, long texts and stable training of the corpus operators.

All texts and credentials are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from trendscope.llm import languages, quality, queries, secret_scan

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_queries_on_empty_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    jobs = [queries.document_secrets, queries.near_duplicate_documents, queries.document_licenses, queries.contaminated_documents, queries.packed_documents]
    jobs += [queries.sharded_documents, queries.document_languages, queries.document_quality, queries.source_vocabulary, queries.filter_audit, queries.whole_packed_documents]
    for job in jobs:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_many_secrets_in_one_text_take_time_in_proportion():
    part = 'db_pwd = "s3cr3tV4lue{0}x"\npassword=hunter2hunter{0}\n'

    def seconds(n):
        text, start = "".join(part.format(i) for i in range(n)), time.process_time()
        assert len(secret_scan.find_secrets(text)) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 12 * seconds(4_000) + 0.5


def test_only_literals_outside_patterns_are_added():
    text = 'token = "aaaa1111bbbb2222" ; db_pwd = "zzzz1111yyyy"'
    assert [k for k, _, _ in secret_scan.find_secrets(text)] == ["assign", "literal"]


def test_scores_do_not_depend_on_how_documents_are_stored(spark):
    chance = random.Random(3)
    docs = [(i, " ".join(chance.choices(["Buy", "now!", "plain", "words", "of", "prose"], k=chance.randint(1, 60)))) for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = table.select("doc_id", (F.xxhash64("text") % 2 == 0).cast("int").alias("quality"))
    models = [quality.train(table.repartition(n, "text"), labels) for n in (1, 7)]
    assert (models[0].weights == models[1].weights).all()


def test_every_labelled_document_is_compared(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 > 0).alias("good"), F.array(F.col("id").cast("double")).alias("x"))
    groups = quality.comparison_groups(rows, 5000, 4995).collect()
    assert sorted(x for g in groups for (x,) in g.good) == [i for i in range(5000) if i % 1000]
    assert len(groups) == 5 and all(g.bad == [[1000.0 * i] for i in range(5)] for g in groups)


def test_scores_reach_the_threshold_as_often_as_the_labels_of_all_documents(spark):
    docs = spark.range(13_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 100 + 1).cast("int")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 100 >= 20).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    assert docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD).count() == 13_000 * 80 // 100


def test_spans_of_mixed_language_text(spark):
    english, german = "the weather is nice and the people are happy with this", "das Wetter ist schön und die Leute sind damit sehr glücklich"
    table = spark.createDataFrame([(english * 20, "en"), (german * 20, "de")], "text string, lang string")
    model, scripts = languages.train(table), languages.script_table()
    text = f"The people are happy with the weather. Die Leute sind sehr glücklich damit! {'123 ' * 3}İ 日本"
    spans = languages.language_spans(text, model, scripts)
    assert [(text[a:b], lang) for a, b, lang in spans][0] == ("The people are happy with the weather", "en")
    assert spans[1][2] == "de" and text[spans[1][0] :].startswith("Die Leute") and len(spans) == 2
    assert languages.language_spans(None, model, scripts) == languages.language_spans("12 34", model, scripts) == []
