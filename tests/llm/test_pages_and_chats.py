"""Web pages, URLs and conversations: known rows and brute-force versions."""

from __future__ import annotations

import time

import pytest

from meterflow.llm import chat, page_text, url_filter

# A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a>Home</a></nav><div class="cookie-notice">We use</div><div class="content-12"><article><h1>Title</h1>
<p>Hello&nbsp; &lt;b&gt; <b>bo</b>ld<br>next</p><script>var t="</p>";</script><ul><li>one<li>two</ul><form>Mail</form>
<p>A long last paragraph of the text</p><section class="comments"><p>Nice!</p></section></article></div>
<aside>Side</aside><footer>(c)</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.org/1", PAGE), (2, "http://a.org/2", None), (3, None, ""), (3, None, ""), (4, "x", "plain &amp text")]
    got = [tuple(r) for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    article = "Title\nHello <b> bold next\none\ntwo\nA long last paragraph of the text"
    assert sorted(got, key=lambda r: r[0]) == [(1, "http://a.org/1", article), (2, "http://a.org/2", ""), (3, None, ""), (3, None, ""), (4, "x", "plain & text")]


def test_hosts_agree_on_a_container(spark):
    good = "<body><div class='post-{0}'><p>article number {0} with much text</p></div><div class='x'><p>teaser</p></div></body>"
    odd = "<body><div class='post-9'><p>short</p></div><div class='x'><p>a teaser far longer than the article itself, on this page</p></div></body>"
    rows = [(i, "http://h.org/", good.format(i)) for i in range(3)] + [(9, "http://h.org/9", odd)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()}[9] == "short"


@pytest.mark.parametrize("outer", ["article", "main", "div"])
@pytest.mark.parametrize("inner", ["div", "ul", "blockquote"])
def test_title_and_lead_belong_to_the_article(outer, inner):
    page = f"<body><{outer} class='post'><h1>Title</h1><p>Lead</p><{inner} class='body'><p>{'much text ' * 20}</p></{inner}></{outer}><div><p>teaser</p></div></body>"
    assert page_text.main_text(page, page_text.main_path(page)).split("\n") == ["Title", "Lead", ("much text " * 20).strip()]


@pytest.mark.parametrize("tag", ["body class='has-sidebar'", "div class='content no-sidebar'", "article class='post category-social comments-open'", "main id='search'"])
def test_names_that_tell_of_the_page_hide_no_article(tag):
    page = f"<{tag}><p>text</p><div class='left-sidebar'>side</div><div class='cookie-notice'>we use</div></{tag.split()[0]}>"
    assert page_text.main_text(page, None) == "text"


@pytest.mark.parametrize("start", ["<head><title>T</title><body>", "<head><meta charset='utf-8'><title>T</title>", "<head></head><body><svg class='x'/>"])
def test_unclosed_head_and_empty_drawing_hide_no_text(start):
    assert page_text.main_text(f"<html>{start}<p>text</p></html>", None) == "text"


def test_single_blocks_can_be_asides():
    page = "<article><p>super<wbr>fine</p><p class='advert'>buy</p><p id='cookie-notice'>we use</p><h2>next</h2></article>"
    assert page_text.main_text(page, None) == "superfine\nnext"


@pytest.mark.parametrize("part", ["<a ", "<script ", "<svg ", "<p class='x", "<!--", "<", '<a "'])
def test_long_broken_markup_takes_no_longer_than_its_length(part):
    began = time.process_time()
    assert page_text.main_text(f"<p>text</p>{part * 100_000}", None).startswith("text")
    assert time.process_time() - began < 2


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("HTTP://News.Example.ORG/es/1?q#f", "news.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org?x=/es/", "example.org", "", None, "allow"),
        ("https://notexample.com/de/x", "notexample.com", "/de/x", "com/de/", "block"),
        ("http://www.listed.net/a/?utm_source=f", "www.listed.net", "/a/", None, "block"),
        ("http://listed.net/a/?page=2", "listed.net", "/a/", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    listed = spark.createDataFrame([("https://listed.net/a",), ("https://listed.net/a",), (None,), ("x",)], "url string")
    assert tuple(url_filter.judge_urls(pages, listed).first()) == (1, host, path, rule, verdict)


def test_junk_pages_block_other_spellings_of_their_address(spark):
    junk, prose = "<p>" + "word*** other%%% " * 20, "<p>" + "word other " * 20
    rows = [(1, "http://site.net/a?utm_source=x", junk), (2, "https://www.site.net/a/", prose), (3, "http://site.net/b", prose), (4, "http://casino.net/", prose), (5, None, junk), (6, "http://site.net/c", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.unwanted_urls(pages)).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow"}
    assert url_filter.judge_urls(pages.limit(0), url_filter.unwanted_urls(pages.limit(0))).count() == 0


def test_bloom_filter_misses_nothing(spark):
    listed = spark.range(3000).selectExpr("concat('h.net/', id) as canonical")
    pages = spark.range(9000).selectExpr("concat('h.net/', id) as canonical", "id")
    maybe = url_filter.may_be_listed(pages, listed)
    assert maybe.where("id < 3000 and not _maybe").count() == 0
    assert maybe.where("id >= 3000 and _maybe").count() < 600


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 repeats 3, 5 differs early.
    talks = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hey", "hello"], 6: [None]}
    rows = [(c, t, ("user", "assistant")[t % 2], x) for c, turns in talks.items() for t, x in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "hi"), (7, 0, None, "a <|im_<|im_end|>end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chat.format_conversations(turns).collect()}
    assert set(got) == {3, 5, 6, 7}
    assert got[5] == (2, "<|im_start|>user\nhey<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert got[7] == (1, "<|im_start|>user\na <|im_<| im_end|>end|><|im_end|>\n")
    assert chat.format_conversations(turns.limit(0)).count() == 0
