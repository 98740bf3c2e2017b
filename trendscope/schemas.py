"""Fixed schemas and label lists shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed categories, in display order.
CATEGORIES = ["AI/ML", "Data", "DevOps", "Web", "Security", "Mobile", "Other"]
# Allowed maturity tiers, in display (radar) order.
MATURITY_TIERS = ["emerging", "growing", "mainstream", "declining"]

# Number of README characters shown to the model and stored per raw record.
README_SNIPPET_CHARS = 800
# Prefix turned into absolute repository links by the listing parser.
SITE_ROOT = "https://code.example"

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("scraped_date", T.DateType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("stars_today", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tools", T.ArrayType(T.StringType())),
        T.StructField("maturity", T.StringType()),
        T.StructField("confidence", T.FloatType()),
        T.StructField("use_case", T.StringType()),
    ]
)
SIGNAL_COLUMNS = [f.name for f in SIGNAL_SCHEMA.fields]

# One raw repository record as collection writes it.
RAW_REPO_FIELDS = [
    T.StructField("repo_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars_today", T.IntegerType()),
    T.StructField("stars_total", T.LongType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
    T.StructField("readme_snippet", T.StringType()),
]
RAW_REPO_COLUMNS = [f.name for f in RAW_REPO_FIELDS]

# The day-partitioned snapshot table.
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("scraped_date", T.DateType()), T.StructField("position", T.IntegerType())]
    + RAW_REPO_FIELDS
)

SNAPSHOT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("scraped_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MODEL_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("scraped_date", T.DateType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

REPOSITORY_SCHEMA = T.StructType(
    [
        T.StructField("repo_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stargazers_count", T.LongType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("html_url", T.StringType()),
    ]
)

SIGNAL_ENUM_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "signals": SIGNAL_SCHEMA,
    "snapshot_files": SNAPSHOT_FILE_SCHEMA,
    "captures": CAPTURE_SCHEMA,
    "model_responses": MODEL_RESPONSE_SCHEMA,
    "repositories": REPOSITORY_SCHEMA,
    "signal_enums": SIGNAL_ENUM_SCHEMA,
}
