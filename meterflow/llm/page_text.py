"""Main text of web pages, by the agreement of a host's pages.

Pages of a host share a template. Every page proposes the container of its article,
found from the one that holds nearly all of its running text and named by a path of
tags and classes without numbers. The host's pages vote on these paths in Spark, and each page is
read again from the winning path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches
from meterflow.llm.url_filter import url_host
from meterflow.operators.joins import broadcast_if_small

# Comments, elements whose content is not text, and tags. A head is read like the rest:
# all it may hold is skipped by itself, and its end tag may be left out.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CONTAINERS = frozenset("body main article section div aside nav header footer form table td ul ol dl blockquote figure details fieldset dialog".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th thead tbody tfoot caption pre hr figcaption summary address html title legend".split())
_SPACED = frozenset(["br", "img"])
# Containers that never hold the article; a header may, inside of it.
_ASIDE = frozenset("nav footer aside form dialog".split())
_ASIDE_WORDS = (
    "(?:ads?|adverts?|advertisement|promo|promotion|sponsor(?:ed)?|sidebar|menu|nav|navbar|navigation|footer"
    "|cookies?|consent|notices?|banner|comments?|replies|disqus|share|sharing|social|related|recommended|subscribe|newsletter|popup|modal"
    "|breadcrumbs?|widget|search|login|pagination|contentinfo|complementary)"
)
_PLACE = "(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|entry|article)[_-])?"
# Whole names only: "has-sidebar" or "comments-open" tell of the page, not of the element.
_ASIDE_NAME = re.compile(
    rf"(?<!\S){_PLACE}{_ASIDE_WORDS}(?:[_-](?:{_ASIDE_WORDS}|\d+|area|bar|block|box|buttons|form|links|list|posts|section|slot|unit))*(?!\S)",
    re.IGNORECASE,
)
_HEADER_NAME = re.compile(r"(?<!\S)(?:(?:site|page|main|top|global)[_-])?(?:header|masthead)(?!\S)", re.IGNORECASE)
# Elements that hold the article whatever they are called.
_NEVER_ASIDE = frozenset("body main article".split())
# Parts of an article, never all of it.
_PARTS = frozenset("table td ul ol dl blockquote figure details".split())
# The share of a page's text that the container of the running text holds at least.
MOST_TEXT = 0.8


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text outside of menus and the like, each with the path
    of its containers. White space in a block is one blank."""
    blocks: list[tuple[str, str]] = []
    open_tags: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, aside
    parts: list[str] = []
    hidden = False  # whether the block's own names make it an aside

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text and not hidden and not open_tags[-1][2]:
            blocks.append((open_tags[-1][1], text))
        parts.clear()

    at = 0
    # A tag that is never closed goes on to the end of the page.
    for found in _MARKUP.finditer(page if page.rfind(">") > page.rfind("<") else f"{page}>"):
        if found.start() > at:
            parts.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if tag in _SPACED:
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        hidden = tag not in _CONTAINERS and not found[2] and bool(_ASIDE_NAME.search(_label(found[4])))
        if tag not in _CONTAINERS:
            continue
        if found[2]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
        elif not found[4].endswith("/"):
            open_tags.append(_opened(tag, found[4], open_tags[-1]))
    parts.append(html.unescape(page[at:]))
    end_block()
    return blocks


def _label(attributes: str) -> str:
    """An element's class, id and role."""
    return " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)) if attributes else ""


def _opened(tag: str, attributes: str, parent: tuple[str, str, bool]) -> tuple[str, str, bool]:
    """The container's place: its path without numbers, and whether it is an aside."""
    label = "" if tag in _NEVER_ASIDE else _label(attributes)
    inside = "article" in parent[1] or "main" in parent[1]
    aside = parent[2] or tag in _ASIDE or bool(_ASIDE_NAME.search(label))
    if not inside:
        aside = aside or tag == "header" or bool(_HEADER_NAME.search(label))
    names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)}
    classes = re.sub(r"\d+", "", names.get("class", "")).split()
    return tag, f"{parent[1]}/{'.'.join([tag, *sorted(classes)[:3]])}", aside


def main_path(page: str) -> str | None:
    """The path of the container that holds the page's whole article.

    The innermost container with most of the text may lack the title, the lead or the
    end. An article or main element around it counts as a whole; without one, so does
    every container around it that has text of its own.
    """
    sizes: Counter[str] = Counter()
    blocks = text_blocks(page)
    for path, text in blocks:
        while path:
            sizes[path] += len(text)
            path = path.rpartition("/")[0]
    if not sizes:
        return None
    most = MOST_TEXT * max(sizes.values())
    path = max((p for p, size in sizes.items() if size >= most), key=lambda p: (p.count("/"), sizes[p], p))
    steps = path.split("/")
    tags = [step.partition(".")[0] for step in steps]
    for whole in ("article", "main"):
        if whole in tags:
            return "/".join(steps[: tags.index(whole) + 1])
    own_text = {p for p, _ in blocks}
    around = ["/".join(steps[:k]) for k in range(2, len(steps) + 1) if tags[k - 1] not in _PARTS]
    return next((p for p in around if p in own_text), around[-1] if around else None)


def main_text(page: str | None, path: str | None) -> str:
    """The blocks below a container path, joined by line breaks; below the page's own
    main path where it has no such container."""
    blocks = text_blocks(page or "")
    for chosen in (path, None):
        if chosen is None:
            chosen = main_path(page or "") or ""
        found = [text for own, text in blocks if own == chosen or own.startswith(f"{chosen}/")]
        if found:
            return "\n".join(found)
    return "\n".join(text for _, text in blocks)


def host_paths(pages: DataFrame) -> DataFrame:
    """Per ``host`` the container ``path`` that most of its pages propose."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [main_path(p) for p in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])

    rows = pages.select(url_host(F.col("url")).alias("host"), "html").where(F.col("html").isNotNull())
    votes = rows.mapInArrow(propose, "host string, path string").where(F.col("path").isNotNull())
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page.

    The text is '' for a NULL or empty page. Pages without a host vote together.
    One row per input row; whole pages are read.
    """

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, path in batches:
            yield pd.Series([main_text(p, w) for p, w in zip(page, path, strict=True)], dtype=object)

    pages = in_small_batches(pages)
    winners = broadcast_if_small(host_paths(pages).checkpoint())
    placed = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(winners, "host", "left")
    return placed.select("page_id", "url", read("html", "path").alias("text"))
