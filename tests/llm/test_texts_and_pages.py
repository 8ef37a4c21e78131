"""Tokens, quality, toxicity, mixing, pages, URLs and licences on small, made-up rows."""

from __future__ import annotations

import base64
import os
import textwrap

import tiktoken
from pyspark.sql import functions as F

from ordermart.llm import toxicity
from ordermart.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, default_ranks
from ordermart.llm.html_text import main_text
from ordermart.llm.licenses import TEMPLATES, scan_licenses
from ordermart.llm.mixing import mix, mixing_plan
from ordermart.llm.quality_rules import ablation, apply_policy, keep_good, quality_ledger
from ordermart.llm.url_filters import filter_urls

TEXTS = [None, "", "  a \x85b\x1c it's\n\n  x", "naïve 日本語 👍🏽 12345", "word " * 3000, "<|endoftext|>"]


def test_tokens_equal_the_reference_encoder_and_round_trip(spark):
    path = default_ranks().removeprefix("file://")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, f"file://{os.path.abspath(path)}")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    rows = docs.select("text", bpe.encode(F.col("text")).alias("ids"), bpe.encode(F.col("text"), offsets=True).alias("o")) \
        .select("*", bpe.decode(F.col("ids")).alias("back"), bpe.decode_text(F.slice("ids", 1, 3)).alias("part")).collect()
    for r in rows:
        text = r.text or ""
        assert r.ids == known.encode_ordinary(text) == r.o.ids
        assert bytes(r.back).decode() == text
        covered = {c for a, b in zip(r.o.starts, r.o.ends) for c in range(a, b)}
        assert covered == set(range(len(text)))


def test_quality_measurements_and_policies(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, "a b c a b c"), (3, clean), (4, clean + "\nline\n line\nline\n\n"), (5, "spam " * 80), (6, "# " * 30 + clean)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, failed int")
    ledger = apply_policy(quality_ledger(docs))
    got = {r.doc_id: r for r in ledger.collect()}
    assert (got[1].n_words, got[1].kept) == (0, False)
    assert (got[2].n_words, got[2].n_repeat_words, got[2].word_chars) == (6, 6, 6)
    assert (got[4].n_dup_lines, got[4].n_repeat_words, got[4].kept) == (1, 0, True)
    assert got[5].n_repeat_words == 80 and got[6].n_symbols == 30
    assert {i for i, r in got.items() if r.kept} == {3, 4}
    assert sorted(tuple(r) for r in keep_good(docs).select("doc_id", "failed").collect()) == [(3, 9), (4, 9)]
    only = {r.rule: (r.failing, r.only_this_rule) for r in ablation(ledger).collect()}
    assert only["repeated_words"][0] == 2 and only["few_words"][0] == 2


def test_toxic_words_are_learned_and_found_in_unseen_texts(spark):
    rows = [(f"tale {i * 7919} of river {i * 31} {'you horrid goblin' if i % 5 == 0 else 'and stone'} end {i}", int(i % 5 == 0))
            for i in range(600)]
    train = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.train(train)
    docs = spark.createDataFrame([(1, "a HORRID goblin came"), (2, "a quiet brook and stone"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert got[1] > 0.8 and got[2] < 0.3 and 0 <= got[3] <= 1
    assert toxicity.train(train.limit(0)).score("x") == 0.5


def test_mixing_meets_weights_and_uses_every_document(spark):
    docs = spark.createDataFrame([(i, "a b " * 5, "x" if i < 900 else "y" if i < 990 else None) for i in range(1000)],
                                 "doc_id long, text string, source string")
    plan = mixing_plan(docs, max_passes=3.0)
    weights = {r.source: r for r in plan.collect()}
    assert abs(weights[""].passes - 3) < 1e-3 and weights["x"].passes == 1
    mixed = mix(docs, plan)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["x"] == 900 and abs(counts["y"] - 90 * weights["y"].passes) <= 1.5 and counts[None] == 30
    assert mixed.select("doc_id").distinct().count() == 1000
    assert mix(docs.limit(0), mixing_plan(docs.limit(0))).count() == 0


def test_page_text_is_the_article_only():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home<li>More</ul></nav>
      <div class="sidebar">Popular things to read</div><article><h1>Title &amp; more</h1><p>One  <b>two</b><br>three<p>Short.
      <div class='ad'>Buy</div><p>After</p></article><section id="comments"><p>First!</p></section><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nOne two three\n\nShort.\n\nAfter"
    assert [main_text(x) for x in (None, "", "plain", "<script>x")] == ["", "", "plain", ""]


def test_page_text_survives_elements_around_and_before_it():
    text = "<h1>Title</h1><p>One two three<p>Four five six"
    article = "Title\n\nOne two three\n\nFour five six"
    for page in (
        f"<article><p class='ad'>Buy{text}</article>",
        f"<article><ul><li class=share>Share<li class=share>Send</ul>{text}</article>",
        f"<article><div class='ad'>Buy</article><article>{text}</article>",
        f"<div class='has-sidebar'><div class='sidebar'>Popular</div>{text}</div>",
        f"<div class='widget'><nav>Home</nav><article>{text}</article></div>",
        f"<form action='/'><div class='menu'>Home</div>{text}</form>",
        f"<head><title>T</title><body>{text}",
        f"<article>{text}<form><table><tr><td>Search</form></table><ol id='comments'>{'<li class=comment>I think so, too' * 9}</ol></article>",
    ):
        assert main_text(page) == article, page


def test_page_text_runs_on_past_menus_and_footers_inside_it():
    inner = "<p>Lead</p><nav>1. Part</nav><p>One two</p><blockquote><p>Said</p><footer>A. Person</footer></blockquote><p>Three four</p>"
    text = "Lead\n\nOne two\n\nSaid\n\nThree four"
    around = "<div>Site</div><nav>Home</nav>{}<footer>Imprint</footer><div>Powered by</div>"
    for page in (f"<article>{inner}</article>", f"<main>{inner}</main>", f"<div>{inner}</div>",
                 inner.replace("</p><nav>", "</p><article><nav>", 1).join(("<main>", "</article></main>"))):
        assert main_text(around.format(page)) == text, page
    assert main_text(f"<main><article>{inner}</article><article>Another</article></main>") == text


def test_listed_rules_win_and_mined_rules_judge_the_rest(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.COM/en/x?a#b", "http://example.com", "x://a.example.com/en/1", "http://com/"]
    urls += [f"http://s{i}.net/fr/casino/{i}" for i in range(50)] + [f"http://t{i}.com/shop/{i}" for i in range(50)]
    urls += ["http://new.org/casino/1", "http://new.org/shop/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(pages).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("", "", None, "allow") and got[1].host == ""
    assert (got[2].host, got[2].path, got[2].rule, got[2].verdict) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[3].rule is None and got[4].verdict == "block" and got[5].rule == "com/"
    assert got[106].verdict == "block" and got[107].verdict == "allow"


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "MIT License"), ("a/b/x.py", "hello"), ("a/c/COPYING", "GNU General Public License, version 3"), ("a/c/d/y", None),
        ("z", "plain"), (None, "Licensed under the Apache License, Version 2.0"), ("a/b/w", "x\nLicensed under CC BY-NC 4.0.")],
        "path string, text string")
    got = {r.path: (r.license, r.via) for r in scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/x.py": ("MIT", "directory"), "a/c/COPYING": ("GPL-3.0", "notice"),
                   "a/c/d/y": ("GPL-3.0", "directory"), "z": (None, None), None: ("Apache-2.0", "notice"),
                   "a/b/w": ("CC-BY-NC-4.0", "notice")}


def test_licences_of_wrapped_headers_and_whole_files(spark):
    gpl = """{0} This file is part of Sample.
{0}
{0} Sample is free software: you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation, either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} Sample is distributed in the hope that it will be useful,
{0} but WITHOUT ANY WARRANTY; without even the implied warranty of
{0} MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
{0} GNU General Public License for more details.
import os
print("much code follows here", os.name)
"""
    whole = {name: max((text for n, text in TEMPLATES if n == name), key=len) for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT")}
    files = {
        "a.py": (gpl.format("#", 3), "GPL-3.0"), "b.c": ("/*\n" + gpl.format(" *", 2).replace("import", " */\nimport"), "GPL-2.0"),
        "c.js": ("// SPDX-License-Identifier: MIT\nlet x = 1", "MIT"), "d.rs": ("/* SPDX-License-Identifier: Apache-2.0 */\n", "Apache-2.0"),
        "e.sh": ("#!/bin/sh\n# SPDX-License-Identifier: GPL-3.0-only\n", "GPL-3.0"),
        "f/COPYING": ("        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation", "GPL-3.0"),
        "f/x": ("text", "GPL-3.0"),
        **{f"{name}/LICENSE": ("Copyright (c) 2020, A. Person\n\n" + textwrap.fill(text, 70), name) for name, text in whole.items()},
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(rows).collect()} == {path: name for path, (_, name) in files.items()}
