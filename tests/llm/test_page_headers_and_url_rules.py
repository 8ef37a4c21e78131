"""Page headers, broken pages and mined URL rules, on made-up pages."""

from __future__ import annotations

import itertools
import time

import pytest
from pyspark.sql import functions as F

from ordermart.llm.html_text import main_text
from ordermart.llm.url_filters import blocked_by_rules, filter_urls

PARAGRAPHS = "".join(f"<p>Paragraph {i} tells a little more about boats and harbours.</p>" for i in range(4))
TEXT = "\n\n".join(f"Paragraph {i} tells a little more about boats and harbours." for i in range(4))


@pytest.mark.parametrize("page, title", [
    ("<body><header>Site name</header><div><h1>Title</h1>{}</div>", True),
    ("<body><div class='header'><h1>Site name</h1></div><div><h1>Title</h1>{}</div>", True),
    ("<body><div id=page><div class='site-header'>Site name</div><div><h1>Title</h1>{}</div></div>", True),
    ("<body><header>Site name</header><article><header><h1>Title</h1></header>{}</article>", True),
    ("<body><div class=post><header><h1>Title</h1></header>{}</div>", True),
    ("<body><header>Site name<main>{}</main></header>", False),
])
def test_only_the_headers_of_pages_go(page, title):
    found = main_text(page.format(PARAGRAPHS))
    assert found.removeprefix("Site name\n\n" if not title else "") == ("Title\n\n" if title else "") + TEXT


def test_time_grows_with_the_length_of_broken_pages():
    start = time.monotonic()
    for broken in ('<a "' * 250_000, "<b>" * 100_000 + "<p>x" * 100_000, "<a href='" * 100_000, '<p class="' * 100_000 + ">"):
        main_text(broken)
    assert time.monotonic() - start < 60
    assert main_text(f'<body><p>One "quoted" word.</p><a title="x>y" href=">">link</a>{PARAGRAPHS}<a "').startswith('One "quoted" word.\n\nlink')
    assert main_text("plain text > more") == "plain text > more"


def test_matching_equals_trying_every_rule(spark):
    sets = [list(c) for n in range(4) for c in itertools.combinations("abcde", n)]
    rules = [(1, ["a"]), (2, ["b", "c"]), (3, ["c", "d", "e"]), (4, ["x"])]
    found = blocked_by_rules(spark.createDataFrame([(s,) for s in sets], "tokens array<string>"),
                             spark.createDataFrame(rules, "rule_id long, tokens array<string>")).collect()
    assert sorted(r.tokens for r in found) == sorted(s for s in sets if any(set(t) <= set(s) for _, t in rules))


def test_mined_rules_say_more_than_the_listed_ones(spark):
    # Listed .net pages are blocked and .com pages allowed; only the casino pages also share a path.
    urls = [f"http://a{i}.net/fr/{'casino/' if i % 2 else ''}{i}x" for i in range(40)] + [f"http://b{i}.com/en/{i}x" for i in range(60)]
    other = ["http://c.org/casino/1", "http://c.org/fr/1", "http://d.net/en/2", "http://e.org/", None, "no address", ""]
    pages = spark.createDataFrame(list(enumerate(urls + other)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages).collect()}
    assert [got[100 + i] for i in range(len(other))] == ["block", *["allow"] * 6]
    assert filter_urls(pages.where(F.lit(False))).count() == 0
