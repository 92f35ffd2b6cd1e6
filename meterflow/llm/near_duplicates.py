"""Near-duplicate documents by consistent weighted sampling.

Texts are sets of five-word shingles, weighted by how often they occur in the text
and, mildly, by how rare they are in the corpus. Improved consistent weighted sampling
draws the same shingle from two texts with a probability equal to their weighted
Jaccard similarity. Texts that agree on a band of samples meet in a bucket. They are
linked when their exact weighted similarity reaches the threshold, and linked texts
form a class.

Each text is first compared with a leader of each of its buckets, which joins most of
a group at little cost. Where a bucket still holds several classes, their texts are
compared with each other in blocks, until any two texts of a bucket are in one class
or have been found to differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches
from meterflow.llm.components import connected_components
from meterflow.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 4
# Orders by which bands choose the leader of a bucket.
LEADER_ORDERS = 3
# The corpus counts shingles in this many cells, so their table has a fixed size;
# a cell's count is that of its common shingles plus an even background.
CELLS = 1 << 18
_SLICES = 64
# A shingle unique to one text weighs up to this much more than a common one.
RARITY = 0.25
# Rows of random numbers; a shingle uses the row of its hash.
_RANDOM_ROWS = 4096
_BLOCK = 2048
# Texts handled together in a task.
_TEXTS = 200
# The texts of a bucket that are compared with each other at once, and their bytes.
BLOCK_TEXTS, BLOCK_BYTES = 2000, 2 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over a 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 44-bit hash, occurrences.

    Rows are ordered by text, then hash. Words are cut at ASCII white space and
    compared in lower case. A text of fewer than five words is one shingle; one
    without words has none. At most 2**20 texts at a time.
    """
    data = [t.lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
    chars = np.frombuffer(b"".join(data), np.uint8)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    inside = np.flatnonzero(~space)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)  # word starts among inside
    length = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, length)
    power = np.full(int(length.max()), 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    word = _mix(np.add.reduceat((chars[inside].astype(np.uint64) + np.uint64(1)) * power[place], first))
    ends = np.cumsum([len(d) for d in data])
    owner = np.searchsorted(ends, inside[first], side="right")
    words = np.bincount(owner, minlength=len(texts))
    stop = np.cumsum(words)
    number = np.arange(len(word))
    starts = (number + SHINGLE_WORDS <= stop[owner]) | (number == (stop - words)[owner])
    at, text = number[starts], owner[starts]
    shingle = np.zeros(len(at), np.uint64)
    for step in range(SHINGLE_WORDS):
        within = at + step < stop[text]
        part = np.where(within, word[np.minimum(at + step, len(word) - 1)], np.uint64(0))
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + part
    keys, count = np.unique(text.astype(np.uint64) << np.uint64(44) | _mix(shingle) >> np.uint64(20), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), count


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _TEXTS):
            yield batch.slice(at, _TEXTS)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each cell of shingles, from all texts: 1 if every text holds
    them, up to 1 + RARITY if few do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(CELLS, np.int64), 0
        for batch in _text_groups(batches):
            values = batch["text"].to_pylist()
            cells += np.bincount(_cell(text_shingles(values)[1]), minlength=CELLS)
            texts += len(values)
        parts = [p.tobytes() for p in cells.reshape(_SLICES, -1)] if texts else []
        yield pa.RecordBatch.from_pydict({"slice": np.arange(len(parts)), "texts": [texts] * len(parts), "counts": parts})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in group["counts"])
        return pa.table({"slice": group["slice"][:1], "texts": [sum(group["texts"].to_pylist())], "counts": [total.tobytes()]})

    schema = "slice long, texts long, counts binary"
    rows = docs.select("text").where(F.col("text").isNotNull()).mapInArrow(count, schema)
    rows = rows.groupBy("slice").applyInArrow(add, schema).collect()
    if not rows:
        return np.ones(CELLS)
    held = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["slice"])])
    texts = rows[0]["texts"]
    return 1 + RARITY * np.log((texts + 1) / np.minimum(held + 1, texts + 1)) / np.log(texts + 1)


def _random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row and sample: r and ln c from Gamma(2, 1), beta uniform."""
    rng, size = np.random.default_rng(20), (_RANDOM_ROWS, BANDS * BAND_SAMPLES)
    r, c = rng.gamma(2, 1, size), np.log(rng.gamma(2, 1, size))
    return r.astype(np.float32), c.astype(np.float32), rng.random(size).astype(np.float32)


def weighted_samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """One consistently drawn (shingle, level) per text and sample, as hashes.

    Takes the rows of :func:`text_shingles`; texts without shingles get zeros.
    """
    r_all, c_all, beta_all = _random_numbers()
    best = np.full((texts, r_all.shape[1]), np.inf, np.float32)
    drawn = np.zeros(best.shape, np.uint64)
    log_weight = np.log(weight).astype(np.float32)
    for at in range(0, len(text), _BLOCK):
        part = slice(at, at + _BLOCK)
        row = (shingle[part] >> np.uint64(30)).astype(np.int64) % _RANDOM_ROWS
        r, beta = r_all[row], beta_all[row]
        level = np.floor(log_weight[part, None] / r + beta)
        value = c_all[row] - r * (level - beta + 1)
        first = np.flatnonzero(np.diff(text[part], prepend=-1))
        least = np.minimum.reduceat(value, first, axis=0)
        size = np.diff(first, append=len(row))
        hit, sample = np.nonzero(value == np.repeat(least, size, axis=0))
        # Shingles with the same random numbers and weight tie. The greatest hash wins, so
        # that a text draws the same whatever stands around it in its batch.
        found = np.zeros(least.shape, np.uint64)
        hashes = _mix(shingle[part][hit] + (level[hit, sample].astype(np.int64).astype(np.uint64) << np.uint64(44)))
        np.maximum.at(found, (np.repeat(np.arange(len(first)), size)[hit], sample), hashes)
        owner = text[part][first]  # a long text goes on in the next block
        known, before = drawn[owner], best[owner]
        drawn[owner] = np.where(least < before, found, np.where(least == before, np.maximum(found, known), known))
        best[owner] = np.minimum(least, before)
    return drawn


def text_bands(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal texts), ``bytes`` and ``bands`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_groups(batches):
            values = batch["text"].to_pylist()
            text, shingle, count = text_shingles(values)
            drawn = weighted_samples(text, shingle, count * shared.value[_cell(shingle)], len(values))
            bands = np.zeros((len(values), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for sample in drawn.reshape(len(values), BANDS, BAND_SAMPLES).transpose(2, 0, 1):
                bands = _mix(bands * np.uint64(0x9E3779B97F4A7C15) + sample)
            has_words = np.bincount(text, minlength=len(values)) > 0
            bands = [b if w else [] for b, w in zip(bands.view(np.int64).tolist(), has_words, strict=True)]
            columns = [batch["doc_id"], batch["key"], batch["bytes"], pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "bytes", "bands"])

    size = F.octet_length("text").cast("long").alias("bytes")
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), size, "text").where(F.col("text").isNotNull())
    return rows.mapInArrow(sketch, "doc_id long, key binary, bytes long, bands array<long>")


def text_key():
    return F.unhex(F.md5(F.col("text").cast("binary")))


def bucket_members(texts: DataFrame) -> DataFrame:
    """``bucket``, ``key``, ``bytes`` and the bucket's ``leader`` for every text that
    shares a bucket, except for the leader itself."""
    entries = texts.select("key", "bytes", F.posexplode("bands").alias("band", "bucket"))
    order = F.xxhash64("key", F.col("band") % LEADER_ORDERS)
    leaders = entries.groupBy("bucket").agg(F.min_by("key", order).alias("leader"), F.count("*").alias("size"))
    members = entries.join(leaders.where(F.col("size") > 1), "bucket").where(F.col("key") != F.col("leader"))
    return members.select("bucket", "key", "bytes", "leader")


def leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys: every text with the leader of each of its buckets. Their
    number grows with the texts, not with the square of a bucket."""
    return members.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float = SIMILARITY) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold.

    ``texts`` has one ``text`` for each ``key``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_groups(batches):
            n = len(batch)
            text, shingle, count = text_shingles(batch["a_text"].to_pylist() + batch["b_text"].to_pylist())
            weight = count * shared.value[_cell(shingle)]
            # The same shingle of both texts of a pair meets in neighbouring rows.
            pair = text % n
            order = np.lexsort((shingle, pair))
            pair, shingle, weight = pair[order], shingle[order], weight[order]
            same = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
            common = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), n)
            total = np.bincount(pair, weight, n) - common
            yield batch.select(["a", "b"]).filter(pa.array(common >= threshold * total))

    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"{name}_text"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
    return both.mapInArrow(compare, "a binary, b binary")


def mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes.

    ``asks`` marks those outside of the bucket's largest class: any two texts of
    different classes include one of them. ``blocks`` and ``ask_blocks`` tell into how
    many blocks all members and those that ask are to be dealt. The leader, already
    compared with all others, does not count. Of buckets with the same members one is kept.
    """
    named = members.join(classes.withColumnRenamed("node", "key"), "key", "left")
    named = named.select("bucket", "key", "bytes", F.coalesce("component", "key").alias("class"))
    sizes = [F.count("*").alias("texts"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("key")).alias("mark")]
    buckets = named.groupBy("bucket", "class").agg(*sizes).groupBy("bucket").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("texts", "bytes", "class")).alias("main"),
        *[F.sum(c).alias(c) for c in ("texts", "bytes")],
        F.bit_xor("mark").alias("mark"),
    )
    blocks = lambda texts, size: F.ceil(F.greatest(texts / BLOCK_TEXTS, size / BLOCK_BYTES, F.lit(1)))
    buckets = buckets.where(F.col("classes") > 1).dropDuplicates(["texts", "bytes", "mark"]).select(
        "bucket",
        F.col("main.class").alias("main"),
        blocks(F.col("texts"), F.col("bytes")).alias("blocks"),
        blocks(F.col("texts") - F.col("main.texts"), F.col("bytes") - F.col("main.bytes")).alias("ask_blocks"),
    )
    mixed = named.join(broadcast_if_small(buckets.checkpoint()), "bucket")
    return mixed.withColumn("asks", F.col("class") != F.col("main")).drop("main", "bytes")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("key", "bucket"), F.col(blocks))


def within_blocks(mixed: DataFrame) -> DataFrame:
    """Every member in one block of its bucket."""
    return mixed.withColumn("ask_block", F.lit(0).cast("long")).withColumn("block", _block("blocks"))


def across_blocks(mixed: DataFrame) -> DataFrame:
    """Every block of those that ask together with every block of all members."""
    asking = mixed.where("asks").withColumn("ask_block", _block("ask_blocks"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = mixed.withColumn("block", _block("blocks")).withColumn("asks", F.lit(False))
    asked = asked.withColumn("ask_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1)))
    return asking.unionByName(asked)


def block_links(blocks: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that join the classes of each block wherever a text that asks is
    similar to one of another class."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def compare(group: pa.Table) -> pa.Table:
        keys, n = group["key"].to_pylist(), len(group)
        parts = [text_shingles(group["text"].slice(at, _TEXTS).to_pylist()) for at in range(0, n, _TEXTS)]
        text = np.concatenate([part[0] + k * _TEXTS for k, part in enumerate(parts)])
        names, shingle = np.unique(np.concatenate([part[1] for part in parts]), return_inverse=True)
        weight = np.concatenate([part[2] for part in parts]) * shared.value[_cell(names)][shingle]
        total, ends = np.bincount(text, weight, n), np.cumsum(np.bincount(text, minlength=n))
        own = np.unique(np.array(group["class"].to_pylist(), object), return_inverse=True)[1]
        asked, links = np.zeros(len(names)), []
        for x in np.flatnonzero(group["asks"].to_numpy()):
            # A similarity cannot exceed the ratio of the weights.
            others = (own != own[x]) & (np.minimum(total, total[x]) >= threshold * np.maximum(total, total[x]))
            if not others.any():
                continue
            mine = slice(ends[x - 1] if x else 0, ends[x])
            asked[shingle[mine]] = weight[mine]
            rows = np.flatnonzero(others[text])
            common = np.bincount(text[rows], np.minimum(weight[rows], asked[shingle[rows]]), n)
            asked[shingle[mine]] = 0
            similar = np.flatnonzero(others & (common >= threshold * (total + total[x] - common)))
            joined, first = np.unique(own[similar], return_index=True)
            links += [(keys[x], keys[y]) for y in similar[first]]
            own[np.isin(own, joined)] = own[x]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    rows = blocks.select("bucket", "ask_block", "block", "key", "class", "asks").join(texts, "key")
    return rows.groupBy("bucket", "ask_block", "block").applyInArrow(compare, "a binary, b binary")


def _texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One ``text`` for each of the keys."""
    wanted = broadcast_if_small(keys.distinct())
    found = docs.select(text_key().alias("key"), "text").where(F.col("text").isNotNull()).join(wanted, "key", "left_semi")
    return found.groupBy("key").agg(F.first("text").alias("text"))


def similar_groups(docs: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of every key that is linked to another one."""
    members = bucket_members(texts).checkpoint()
    pairs = leader_pairs(members).checkpoint()
    found = _texts_of(docs, pairs.select(F.col("a").alias("key")).union(pairs.select("b")))
    classes = connected_components(similar_pairs(pairs, found, rarity, threshold))
    # Blocks first merge what they can by themselves; only buckets of several blocks
    # that still hold several classes then need every block to meet the others.
    for deal in (within_blocks, across_blocks):
        mixed = mixed_buckets(members, classes).checkpoint()
        if mixed.isEmpty():
            break
        links = block_links(deal(mixed), _texts_of(docs, mixed.select("key")), rarity, threshold).checkpoint()
        if not links.isEmpty():
            classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        members = members.join(mixed.where("blocks > 1").select("bucket").distinct(), "bucket", "left_semi")
    return classes


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``.

    Documents with equal or similar texts, directly or through others, share a
    class, named by its least doc_id. Empty texts are equal to each other; a NULL
    text is in a class of its own. Repeated rows stay repeated, an empty table gives
    an empty result, and other columns are ignored.
    """
    rarity = shingle_rarity(in_small_batches(docs))
    rows = text_bands(docs, rarity).checkpoint()
    texts = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("bytes", "bands")])
    members = similar_groups(docs, texts, rarity, threshold)
    named = members.join(texts.select(F.col("key").alias("node"), "first_id"), "node")
    names = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = named.join(names, "component").select(F.col("node").alias("key"), "class_id")
    classes = texts.select("key", "first_id").join(linked, "key", "left")
    classes = classes.select("key", F.coalesce("class_id", "first_id").alias("class_id"))
    alone = docs.where(F.col("text").isNull()).select(F.col("doc_id").cast("long"), F.col("doc_id").cast("long").alias("class_id"))
    return rows.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id").union(alone)


def drop_near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without those that repeat another one: of each class the one
    with the least doc_id stays, unchanged.

    Rows with the same doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    classes = near_duplicate_classes(docs, threshold)
    gone = classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)
