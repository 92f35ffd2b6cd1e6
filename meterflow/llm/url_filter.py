"""URL filtering by rules and by a list of canonical URLs.

Most pages are settled without touching the list: a blocked Bloom filter built from
it rules them out with one look at a single 512-bit block. Only possible hits
go to an exact join with the list, which removes the false positives. The filter has a
fixed largest size, so it can always be broadcast; a longer list lets more
pages through to the join but never changes a verdict.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of eight 64-bit words: 8 MB at most.
MAX_BLOCKS = 1 << 17
LISTED_PER_BLOCK = 32
_WORDS = 8
# Parameters that say where a visitor came from, not what the page is.
TRACKING = r"(?:utm_[^=&#]*|ref|fbclid|gclid)(?:=[^&#]*)?"

# Words in a host's name that mark gambling, adult, drug, tracking and spam sites.
UNWANTED_TERMS = ("adult", "ads?", "bets?", "betting", "casino", "cialis", "loans?", "pills?", "poker", "porn", "spam", "track(?:er|ing)?", "viagra", "xxx")

# Symbols of generated junk, and the share of a page's source that they make up at most.
JUNK_SYMBOLS = "#*$%"
MOST_SYMBOLS = 0.02


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains below a path, written
    ``host/path``; the longest fitting rule wins, of equal ones the longer host."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.pattern.partition("/")
        on_host = (host == own_host) | host.endswith("." + own_host)
        return on_host & path.startswith(slash + own_path)


DEFAULT_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z
    in lower case; '' without ``://`` or for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, fragment,
    tracking parameters or closing slash. '' when there is no host."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?:^|&){TRACKING}(?=&|$)", ""), "^&", "")
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    page = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(host == "", "").when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the block, from a second hash."""
    places = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    place = [F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(_WORDS)]
    return [F.call_function("shiftleft", one, p) for p in place]


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of a ``canonical`` column: a row of words per non-empty block."""
    words = [F.bit_or(bit).alias(f"_word{i}") for i, bit in enumerate(_bits(F.col("canonical")))]
    return listed.groupBy(_block(F.col("canonical"), blocks).alias("_block")).agg(*words)


def may_be_listed(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages`` with ``_maybe``: false only when ``canonical`` is surely not listed."""
    blocks = min(max(listed.count() // LISTED_PER_BLOCK, 1), MAX_BLOCKS)
    words = F.broadcast(bloom_blocks(listed, blocks))
    keyed = pages.withColumn("_block", _block(F.col("canonical"), blocks)).join(words, "_block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col("canonical"))):
        hit = hit & (F.col(f"_word{i}").bitwiseAND(bit) != 0)
    return keyed.select(*pages.columns, F.coalesce(hit, F.lit(False)).alias("_maybe"))


def judge_urls(pages: DataFrame, listed_urls: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that fits it, and the ``verdict``.

    Pages without a fitting rule are blocked when their canonical URL is among
    ``listed_urls`` (a ``url`` column; repeated, NULL and hostless entries do not
    matter), else allowed. One row per input row, also for a NULL url.
    """
    listed = listed_urls.select(canonical_url(F.col("url")).alias("canonical")).where(F.col("canonical") != "")
    listed = listed.distinct().checkpoint()
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("canonical"))
    ordered = sorted(rules, key=lambda r: (-len(r.pattern), -len(r.pattern.partition("/")[0]), r.pattern))
    rule, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for r in ordered:
        rule, verdict = rule.when(r.fits(host, path), r.pattern), verdict.when(r.fits(host, path), r.verdict)
    judged = judged.withColumn("rule", rule).withColumn("verdict", verdict)
    ruled = judged.where(F.col("rule").isNotNull())
    open_pages = may_be_listed(judged.where(F.col("rule").isNull()), listed)
    cleared = open_pages.where(~F.col("_maybe")).withColumn("verdict", F.lit("allow"))
    exact = listed.withColumn("_listed", F.lit(True))
    checked = open_pages.where(F.col("_maybe")).join(exact, "canonical", "left")
    checked = checked.withColumn("verdict", F.when(F.col("_listed"), "block").otherwise("allow"))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return ruled.select(columns).union(cleared.select(columns)).union(checked.select(columns))


def unwanted_urls(pages: DataFrame, terms: tuple[str, ...] = UNWANTED_TERMS, junk: float = MOST_SYMBOLS) -> DataFrame:
    """A ``url`` list drawn from crawled pages themselves.

    It holds the addresses of pages whose source (``html``) is full of symbols that prose
    hardly has, and of those on hosts that carry an unwanted term as a whole word of
    their name. Other pages at a listed address, however it is spelled, are then
    blocked as well. NULL and empty pages tell nothing.
    """
    named = url_host(F.col("url")).rlike(rf"(?:^|[.-])(?:{'|'.join(terms)})(?:[.:-]|$)")
    symbols = F.length("html") - F.length(F.translate("html", JUNK_SYMBOLS, ""))
    return pages.where(named | (symbols > junk * F.length("html"))).select("url")
