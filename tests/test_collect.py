"""Collection from captured responses: count parsing, listing cards, README and
search decoding, source choice, and a round trip from rendered pages back to
the rows they were rendered from. All pages and responses are made up for the test."""

from __future__ import annotations

import base64
import datetime as dt
import html
import json
from trendscope.sources import captures as cap

DAY = dt.date(2026, 3, 1)
DAY2 = dt.date(2026, 3, 2)
CAPTURE_SCHEMA = (
    "capture_id bigint, scraped_date date, kind string, repo_name string, page int, "
    "status int, body string, fetched_at timestamp"
)

COUNT_CASES = [
    ("1,234", 1234),
    ("1.2k", 1200),
    ("2M", 2000000),
    ("87 stars today", 87),
    ("32.3k", 32299),
    ("-5", 5),
    ("12 members", 12000000),
    (None, 0),
    ("", 0),
    ("none", 0),
    ("1.2.3", 0),
    (".", 0),
    ("  4 k ", 4000),
    ("1.2\u00a0k", 1200),
]


PAGE = """
<html><body>
<article class="Box-row">
  <h2 class="h3"><a href="/acme/widget"> acme /
     widget </a></h2>
  <p class="col-9">A <b>fast</b> &amp; small widget</p>
  <span itemprop="programmingLanguage">Go</span>
  <a href="/acme/widget/stargazers"> 1,234 </a>
  <span class="d-inline-block float-sm-right">87 stars today</span>
</article>
<article class="Box-row"><h2><span>no link here</span></h2><p>dropped</p></article>
<article class="Box-row"><h2><a href="/big/count">big / count</a></h2>
  <span class="d-inline-block float-sm-right">5000m stars today</span></article>
<article class="Box-row other">
  <h2><a href="">bare / repo</a></h2>
</article>
<div class="Box-row">not an article</div>
</body></html>
"""


def test_oversized_daily_count_does_not_fail(spark):
    rows = [(1, DAY, "listing", None, 0, 200, PAGE, dt.datetime(2026, 3, 1, 1, 0))]
    responses = cap.latest_responses(spark.createDataFrame(rows, CAPTURE_SCHEMA))
    got = {r.repo_name: r.stars_today for r in cap.extract_listings(cap.listing_cards(responses)).collect()}
    assert got == {"acme/widget": 87, "big/count": None, "bare/repo": 0}


def _captures(spark, rows):
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 1, minute)


def test_readme_decoding(spark):
    text = "héllo wörld " * 5 + "😀 end"
    encoded = base64.b64encode(text.encode("utf-8")).decode("ascii")
    wrapped = "\n".join(encoded[i : i + 20] for i in range(0, len(encoded), 20)) + "\n"
    bad_utf8 = base64.b64encode(b"ok\xff\xfedone").decode("ascii")
    cut = text.index("😀") + 1
    rows = [
        (1, DAY, "readme", "a/wrapped", None, 200, json.dumps({"content": wrapped}), _at(1)),
        (2, DAY, "readme", "a/bad-utf8", None, 200, json.dumps({"content": bad_utf8}), _at(1)),
        (3, DAY, "readme", "a/missing", None, 404, json.dumps({"message": "Not Found"}), _at(1)),
        (4, DAY, "readme", "a/not-json", None, 200, "<html>error</html>", _at(1)),
        (5, DAY, "readme", "a/bad-padding", None, 200, json.dumps({"content": "abc"}), _at(1)),
        (6, DAY, "readme", "a/retried", None, 500, "", _at(1)),
        (7, DAY, "readme", "a/retried", None, 200, json.dumps({"content": bad_utf8}), _at(2)),
    ]
    responses = cap.latest_responses(_captures(spark, rows))
    full = {r.repo_name: r.readme_snippet for r in cap.decode_readmes(responses).collect()}
    assert full == {
        "a/wrapped": text,
        "a/bad-utf8": "okdone",
        "a/missing": "",
        "a/not-json": "",
        "a/bad-padding": "",
        "a/retried": "okdone",
    }
    short = {r.repo_name: r.readme_snippet for r in cap.decode_readmes(responses, chars=cut).collect()}
    assert short["a/wrapped"] == text[:cut] and short["a/wrapped"].endswith("😀")


def test_search_results(spark):
    page0 = {
        "items": [
            {"full_name": "a/one", "stargazers_count": 5, "topics": None, "html_url": "u1",
             "created_at": "2026-02-28T10:00:00Z"},
            {"description": "no name", "language": "Go"},
        ]
    }
    page1 = {"items": [{"full_name": "a/three", "stargazers_count": None, "topics": ["t"]}]}
    rows = [
        (1, DAY, "search", None, 1, 200, json.dumps(page1), _at(1)),
        (2, DAY, "search", None, 0, 200, json.dumps(page0), _at(1)),
        (3, DAY2, "search", None, 0, 200, json.dumps({"total_count": 0}), _at(1)),
        (4, DAY2, "search", None, 1, 503, json.dumps(page0), _at(1)),
    ]
    got = cap.extract_search_results(cap.latest_responses(_captures(spark, rows))).orderBy("position").collect()
    assert [(r.scraped_date, r.page, r.item, r.position) for r in got] == [(DAY, 0, 0, 0), (DAY, 0, 1, 1), (DAY, 1, 0, 2)]
    one, nameless, three = got
    assert (one.repo_name, one.stars_total, one.topics, one.url, one.stars_today) == ("a/one", 5, [], "u1", 0)
    assert one.created_at is not None
    assert (nameless.repo_name, nameless.stars_total, nameless.language) == ("", 0, "Go")
    assert (three.stars_total, three.topics) == (None, ["t"])


def _card_html(repo: dict) -> str:
    owner, name = repo["repo_name"].split("/")
    parts = [f'<h2 class="h3 lh-condensed"><a href="/{repo["repo_name"]}">{owner} /\n  {name}</a></h2>']
    if repo["description"] is not None:
        parts.append(f"<p>{html.escape(repo['description'])}</p>")
    if repo["language"] is not None:
        parts.append(f'<span><span itemprop="programmingLanguage">{repo["language"]}</span></span>')
    parts.append(f'<a href="/{repo["repo_name"]}/stargazers">{repo["stars_total"]:,}</a>')
    parts.append(f'<span class="d-inline-block float-sm-right">{repo["stars_today"]} stars today</span>')
    return '<article class="Box-row">' + "".join(parts) + "</article>"


REPOS = [
    {"repo_name": f"owner{i}/repo{i}", "description": None if i == 2 else f"Tool <{i}> & more",
     "language": None if i == 3 else "Rust", "stars_today": 10 * i, "stars_total": 1500 * i}
    for i in range(1, 7)
]
