"""Repo names and addresses of listing cards, on hand-written cards."""

from trendscope.sources.captures import normalize_identity


def test_names_lose_white_space_and_links_become_absolute(spark):
    cards = [(" acme /\n  one\t", "/acme/one", True), ("acme/two", "", True), ("acme / three", None, True), ("x", "/x", False)]
    frame = spark.createDataFrame([("2026-01-14", 1, i, *c) for i, c in enumerate(cards)], "scraped_date string, page int, card int, raw_name string, href string, has_link boolean")
    found = {r.card: (r.repo_name, r.url and r.url.split("://")[1].split("/", 1)[1]) for r in normalize_identity(frame).collect()}
    assert found == {0: ("acme/one", "acme/one"), 1: ("acme/two", None), 2: ("acme/three", None)}
