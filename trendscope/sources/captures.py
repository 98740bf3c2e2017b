"""Captured HTTP responses: listing pages, search results, topics and READMEs.

One row per captured fetch. A *response* is the latest capture of its key:
(day, kind, page) for listing and search pages, (day, kind, repo) for topic
and README lookups; earlier captures are failed attempts or repeated
deliveries. Only a status-200 response succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.counts import parse_display_count
from ..functions.text import absolute_url, decode_base64_text, strip_all_whitespace
from ..schemas import README_SNIPPET_CHARS, SITE_ROOT
from ..session import setting, stage
from .listing_html import CARD_SCHEMA, PAGES_AT_ONCE, cards_from_pages

RESPONSE_KEY = ["scraped_date", "kind", "page", "repo_name"]


def latest_responses(captures: DataFrame) -> DataFrame:
    """The response of every key (greatest ``fetched_at``, then ``capture_id``)
    with the number of captures of that key; picked by a partial aggregation."""
    latest = captures.groupBy(*RESPONSE_KEY).agg(
        F.max_by(F.struct("capture_id", "status", "body", "fetched_at"), F.struct("fetched_at", "capture_id")).alias(
            "r"
        ),
        F.count(F.lit(1)).alias("captures"),
    )
    return latest.select(*RESPONSE_KEY, "r.capture_id", "r.status", "r.body", "r.fetched_at", "captures")


def succeeded(responses: DataFrame, kind: str) -> DataFrame:
    return responses.where((F.col("kind") == kind) & (F.col("status") == 200))


def block_positions(rows: DataFrame, day: str, block: str, inner: str, out: str = "position") -> DataFrame:
    """0-based position of each row within its day, ordered by (block, inner).

    Rows are counted per (day, block) and a running total over the blocks of a
    day gives each block's offset. The window runs over the small per-block
    count table, never over the rows, so a heavy day is not gathered in one task.
    ``rows`` is read twice (counts and order), so costly input should be staged
    first (``listing_cards`` does this for the parsed pages).
    """
    counts = rows.groupBy(day, block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(day).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    within = F.row_number().over(Window.partitionBy(day, block).orderBy(inner)) - 1
    return (
        rows.withColumn("_within", within)
        .join(offsets, [day, block])
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("int"))
        .drop("_within", "_offset")
    )


# --- listing pages ------------------------------------------------------------------------


def parse_listing_pages(responses: DataFrame) -> DataFrame:
    """Every card of every successful listing page, in page order (no positions)."""
    pages = succeeded(responses, "listing").select("scraped_date", "page", "capture_id", "body")
    return pages.mapInPandas(cards_from_pages, CARD_SCHEMA)


def listing_cards(responses: DataFrame, staged: bool = True) -> DataFrame:
    """Every card of every successful listing page, with its page-level position.

    The positions read the parsed cards twice (per-page counts and order within
    a page). With ``staged`` the cards are first checkpointed to the session's
    checkpoint folder (a shared folder on a cluster), so each page is parsed
    once and the lineage back to the HTML is cut (see ``session.stage``). Pages are
    large, so Python gets few of them at a time.

    Columns: scraped_date, page, capture_id, card, position, has_link, raw_name,
    href, description, language, stars_today_text, stars_total_text.
    """
    cards = parse_listing_pages(responses)
    if staged:
        with setting(cards.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", PAGES_AT_ONCE):
            cards = stage(cards)
    return block_positions(cards, "scraped_date", "page", "card")


def extract_listings(cards: DataFrame) -> DataFrame:
    """One row per card with a title link: identity, description, language, counts."""
    return card_fields(cards.where(F.col("has_link"))).drop("has_link")


def card_fields(cards: DataFrame) -> DataFrame:
    """The raw record fields of every card, with or without a title link.

    A daily star count too large for an integer is NULL rather than failing the job.
    """
    return cards.select(
        "scraped_date",
        "page",
        "card",
        "position",
        "has_link",
        strip_all_whitespace(F.col("raw_name")).alias("repo_name"),
        absolute_url(F.col("href"), SITE_ROOT).alias("url"),
        "description",
        "language",
        F.when(F.col("stars_today_text").isNotNull(), parse_display_count(F.col("stars_today_text")))
        .otherwise(F.lit(0))
        .try_cast("int")
        .alias("stars_today"),
        F.when(F.col("stars_total_text").isNotNull(), parse_display_count(F.col("stars_total_text")))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("stars_total"),
    )


def normalize_identity(cards: DataFrame) -> DataFrame:
    """Raw title-link text and href of each titled card -> repo name and absolute URL."""
    return cards.where(F.col("has_link")).select(
        "scraped_date",
        "page",
        "card",
        "raw_name",
        strip_all_whitespace(F.col("raw_name")).alias("repo_name"),
        absolute_url(F.col("href"), SITE_ROOT).alias("url"),
    )


def count_texts(cards: DataFrame) -> DataFrame:
    """Distinct star-count texts of titled cards with their parsed values."""
    kept = cards.where(F.col("has_link"))
    texts = kept.select(F.col("stars_today_text").alias("text")).unionByName(
        kept.select(F.col("stars_total_text").alias("text"))
    )
    return texts.where(F.col("text").isNotNull()).distinct().select(
        "text", parse_display_count(F.col("text")).alias("value")
    )


def dropped_cards(cards: DataFrame) -> DataFrame:
    """Cards with no title link (silently dropped by collection) and their page's capture."""
    return cards.where(~F.col("has_link")).select("scraped_date", "page", "card", "position", "capture_id")


# --- search results -----------------------------------------------------------------------


def extract_search_results(responses: DataFrame) -> DataFrame:
    """One raw repo row per item of each successful search response.

    ``stars_today`` is always 0 (search has no per-day delta); a missing name
    is ``''``, missing stars 0, missing or null topics ``[]``.
    """
    pages = succeeded(responses, "search").select(
        "scraped_date", "page", F.try_parse_json(F.col("body")).alias("doc")
    )
    items = pages.where(J.is_object(F.col("doc"))).select(
        "scraped_date",
        "page",
        F.posexplode(F.try_variant_get(F.col("doc"), "$.items", "array<variant>")).alias("item", "v"),
    )
    v = F.col("v")
    stars = J.field(v, "stargazers_count")
    topics = J.field(v, "topics")
    row = items.select(
        "scraped_date",
        "page",
        F.col("item").cast("int").alias("item"),
        F.coalesce(J.as_string(J.field(v, "full_name")), F.lit("")).alias("repo_name"),
        J.as_string(J.field(v, "description")).alias("description"),
        J.as_string(J.field(v, "language")).alias("language"),
        F.lit(0).alias("stars_today"),
        F.when(J.is_absent(stars), F.lit(0).cast("long"))
        .otherwise(F.try_variant_get(stars, "$", "bigint"))
        .alias("stars_total"),
        F.coalesce(J.string_array(topics), F.array().cast("array<string>")).alias("topics"),
        J.as_string(J.field(v, "html_url")).alias("url"),
        F.try_to_timestamp(J.as_string(J.field(v, "created_at"))).alias("created_at"),
    )
    positioned = block_positions(row, "scraped_date", "page", "item")
    return positioned.select(
        "scraped_date",
        "page",
        "item",
        "position",
        "repo_name",
        "description",
        "language",
        "stars_today",
        "stars_total",
        "topics",
        "url",
        "created_at",
    )


# --- per-repo lookups ---------------------------------------------------------------------


def decode_readmes(responses: DataFrame, chars: int = README_SNIPPET_CHARS) -> DataFrame:
    """First ``chars`` characters of each README response; ``''`` on any failure."""
    readmes = responses.where(F.col("kind") == "readme")
    doc = F.try_parse_json(F.col("body"))
    content = J.field(doc, "content")
    ok = (F.col("status") == 200) & J.is_object(doc) & J.is_string(content)
    snippet = F.when(ok, decode_base64_text(J.as_string(content), chars)).otherwise(F.lit(""))
    return readmes.select("scraped_date", "repo_name", F.coalesce(snippet, F.lit("")).alias("readme_snippet"))


def extract_topics(responses: DataFrame) -> DataFrame:
    """Topic names of each topics response; ``[]`` on any failure."""
    no_topics = F.array().cast("array<string>")
    return topic_lookups(responses).withColumn("topics", F.coalesce("topics", no_topics))


def topic_lookups(responses: DataFrame) -> DataFrame:
    """Topic names of each topics response, which may be none; NULL on any failure."""
    lookups = responses.where(F.col("kind") == "topics")
    doc = F.try_parse_json(F.col("body"))
    names = J.field(doc, "names")
    ok = (F.col("status") == 200) & J.is_object(doc) & J.is_string_array(names)
    topics = F.when(ok, J.string_array(names))
    return lookups.select("scraped_date", "repo_name", topics.alias("topics"))


def fetch_failures(captures: DataFrame) -> DataFrame:
    """Per (day, kind): responses, failed responses, and superseded captures."""
    latest = F.max_by("status", F.struct("fetched_at", "capture_id"))
    responses = captures.groupBy(*RESPONSE_KEY).agg(latest.alias("status"), F.count(F.lit(1)).alias("captures"))
    return responses.groupBy("scraped_date", "kind").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != 200).alias("failed"),
        (F.sum("captures") - F.count(F.lit(1))).cast("long").alias("superseded"),
    )
