"""Document fingerprints by winnowing.

Every run of three words is hashed; of the hashes in each window the least is
kept, the rightmost among equals. Two texts that share a passage of at least
``WINDOW + RUN_WORDS - 1`` words therefore share a kept hash. A kept value holds
the hash in its upper 33 bits and its place in the text, counted from the end, in the
lower 30, so that the least value is also the rightmost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import let, window_hashes, words

RUN_WORDS = 3
WINDOW = 8  # a power of two: minima of windows are built by doubling
_PLACE_BITS = 30
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def _window_minima(values: Column, width: int) -> Column:
    """The least value of every window; of all of them if there are fewer."""
    if width == 1:
        return values
    ahead = width // 2

    def double(minima: Column) -> Column:
        # A value past the end is NULL, which least() skips.
        later = F.slice(minima, ahead + 1, F.greatest(F.size(minima) - ahead, F.lit(0)))
        return F.zip_with(minima, later, lambda a, b: F.least(a, b))

    return let(_window_minima(values, ahead), double)


def winnow(text: Column | str) -> Column:
    """Kept values of a text in order of place; a text of fewer than three words
    has one for all its words, and a text without words has none."""

    def packed(tokens: Column) -> Column:
        short = F.array(F.xxhash64(tokens))
        runs = F.when(F.size(tokens) >= RUN_WORDS, window_hashes(tokens, RUN_WORDS)).otherwise(short)
        runs = F.when(F.size(tokens) > 0, runs).otherwise(F.array().cast("array<bigint>"))
        return F.transform(
            runs,
            lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 64 - 33), _PLACE_BITS).bitwiseOR(F.lit(_LAST_PLACE) - i),
        )

    def whole_windows(minima: Column) -> Column:
        # Minima near the end saw a cut window; the first of a short text saw all.
        return F.slice(minima, 1, F.greatest(F.size(minima) - (WINDOW - 1), F.lit(1)))

    return F.array_distinct(let(_window_minima(let(words(text), packed), WINDOW), whole_windows))


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of a winnowed text, without their places."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, _PLACE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared over all kept hashes of two texts, 0 to 1; two empty ones are alike."""
    together = F.size(F.array_union(a, b))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / together)


def fingerprint(kept: Column) -> Column:
    """Kept hashes and places as one string, ``hash@place`` joined by blanks."""
    place = lambda v: F.lit(_LAST_PLACE) - v.bitwiseAND(F.lit(_LAST_PLACE))
    parts = F.transform(kept, lambda v: F.concat(F.hex(F.shiftright(v, _PLACE_BITS)), F.lit("@"), place(v).cast("string")))
    return F.array_join(parts, " ")


def following_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``, the next larger id; after the last comes the first.

    Ids are dealt out in ranges, so no task sees all of them. NULL ids are left
    out and repeated ones count once.
    """
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    ranged = ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per range: the first id of the next range follows its last id.
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("part")
    firsts = firsts.select("part", F.lead("first").over(order).alias("next_first"), F.min("first").over(Window.partitionBy()).alias("least"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    following = ranged.withColumn("inside", inside).join(F.broadcast(firsts), "part")
    return following.select("doc_id", F.coalesce("inside", "next_first", "least").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how they compare.

    The edited copy ends with the beginning of the next document in place of the
    text's own last quarter. ``near_edited`` is the likeness of the text to its
    copy, ``near_next`` that to the next document. A NULL text is an empty one.
    Rows that repeat a doc_id give a row for each pair with the rows of the next id;
    rows without a doc_id have no next document and are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = following_ids(docs)
    # The end of each text is replaced by so many characters of the next one.
    needs = texts.select("doc_id", (F.char_length("text") / 4).cast("int").alias("quarter")).join(links, "doc_id")
    needs = needs.select(F.col("doc_id").alias("before_id"), "quarter", F.col("next_id").alias("doc_id"))
    heads = texts.join(needs, "doc_id").select(
        F.col("before_id").alias("doc_id"),
        F.expr("substring(text, 1, quarter)").alias("head"),
        kept_hashes(winnow("text")).alias("next_kept"),
    )
    edited = F.expr("concat(substring(text, 1, char_length(text) - quarter), head)")
    both = texts.join(heads, "doc_id").withColumn("quarter", (F.char_length("text") / 4).cast("int"))
    both = both.select("doc_id", "text", edited.alias("edited"), "next_kept")
    # Exploding a single value keeps Spark from computing the fingerprints again.
    kept = F.struct(winnow("text").alias("own"), winnow("edited").alias("edited"))
    both = both.select("*", F.explode(F.array(kept)).alias("kept"))
    own = kept_hashes(F.col("kept.own"))
    return both.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("kept.own")).alias("fingerprint"),
        fingerprint(F.col("kept.edited")).alias("edited_fingerprint"),
        likeness(own, kept_hashes(F.col("kept.edited"))).alias("near_edited"),
        likeness(own, F.col("next_kept")).alias("near_next"),
    )
