"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (
    alignment,
    counts,
    lines,
    neighbours,
    packing,
    passages,
    pieces,
    prints,
    quality,
    scores,
    simhash,
    urls,
)
from visitlens.storage import stable_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after passages that an earlier document has are cut out."""
    return passages.passage_dedup(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after lines are cut out that an earlier document has, give or take a few edits."""
    return lines.line_dedup(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality.ledger(_table(spark, folder, "documents"))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE_RULES)).alias("base_failed"),
        quality.passes(quality.POLICIES[2]).alias("kept"),
        "failures",
    )


#: Address rules of the crawl: host, path and verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The address rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096.

    Later runs look up the texts that earlier ones have counted.
    """
    found = counts.token_counts(
        _table(spark, folder, "documents"),
        tokenizer_path("piece_bpe_32k.model"),
        stable_dir(spark, "token-counts"),
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a word model finds every document; a fifth of them is held out."""
    return scores.score_documents(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how well it tells an edited version from a neighbour."""
    return prints.edit_test(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(
        _table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model")
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where two tokenizers end their tokens together in every document, and how usual the pairs are."""
    return alignment.align_documents(
        _table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by inner product in steps of 1/256."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(whole, steps).alias("vector"))
    return neighbours.top_k(vectors, "vec_id % 50 = 0")
