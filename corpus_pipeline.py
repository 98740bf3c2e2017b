"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages as (name, function). Each function takes
``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read
again as the next stage's documents. All but the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.llm import decontamination, languages, near_duplicates, packing, secret_scan
from trendscope.llm.staging import staged
from trendscope.tables import read_table

# Below this score a text is in none of the corpus's languages.
MIN_LANGUAGE_SCORE = 0.2
TOKENIZER = "word_bpe_49k.json"


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that labelled documents have.

    If no document has a language label, all documents with letters stay."""
    model = languages.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(languages.language_of(F.col("text"), model).score >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Of rows that repeat both id and text one stays. Documents without an id are in no group."""
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL"))
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in every text; the documents stay."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece, with its ids, a place in a sequence."""
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packing.pack(staged(pieces, "pieces"))


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
