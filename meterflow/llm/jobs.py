"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and
``conversations``. Each is a function of (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_rules,
    repetition,
    url_filter,
    whitening,
)
from meterflow.plans.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality_rules.judge_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy, with how alike
    they are to each other and to the next document."""
    return fingerprints.compare_with_edits(table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by host rules and a list of URLs."""
    pages = table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.unwanted_urls(pages))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text
    decoded from them, to compare encodings without storing them."""
    encoded = bpe.encode_documents(table(spark, base_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each exact kind."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    exact = F.filter("spans", lambda s: s["base"])
    counts = [
        F.size(F.filter(exact, _is_kind(k))).cast("long").alias(f"n_{k}")
        for k in ("email", "ip", "card", "phone")
    ]
    return found.select("doc_id", *counts, F.sha2(_joined(exact), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces placed in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"))


def chat_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations rendered for training, without snapshots of longer ones."""
    return chat.format_conversations(table(spark, base_dir, "conversations"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, from labels outside of the held-out fold."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~language.is_held_out("doc_id")))
    named = language.identify_languages(docs, model)
    return named.select("doc_id", language.is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of equal and similar documents that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page, without what its host repeats around it."""
    texts = page_text.extract_main_text(table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the four directions of most variance, one row for each,
    with its distance from the mean and how good the fit is."""
    white = whitening.whiten_embeddings(table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    # Whole numbers throughout, so the distance is exact; NULL beyond 64 bits.
    apart = F.zip_with("x", "sums", lambda x, total: F.try_subtract(F.try_multiply("n", x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda so_far, d: F.try_add(so_far, F.try_multiply(d, d)))
    rows = white.select("vec_id", "n", deviation.alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
    return rows.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    plan = mixing.plan_mix(table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs and the one that repeats its period most
    often (the first of equal ones), with digests of all runs and of the collapsed text."""
    found = repetition.find_repetition(docs)
    by_repeats = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("sooner"), (-r["period"]).alias("shorter"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", F.array_max(by_repeats)["run"].alias("most"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
