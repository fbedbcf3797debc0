"""Token counts with a cache that outlives the job.

The cache is a table of text digests and counts, one folder for each version of
a tokenizer. A job looks its texts up, encodes each missing text once however
often it occurs, and adds the new counts to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import by_size
from visitlens.llm.tokens import piece_counts
from visitlens.storage import exists


#: The columns of the cache.
COUNTS = "digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def token_counts(docs: DataFrame, model: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``model`` is the path of a sentencepiece model, ``cache`` the folder of the
    cache, which need not exist yet. A null text counts as empty. Repeated rows
    each get their count.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(model)}"
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    missing = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    # The schema is given, so a folder that a failed first write left empty does no harm.
    stored = lambda: spark.read.schema(COUNTS).parquet(folder)
    if exists(spark, folder):
        missing = missing.join(stored().select("digest"), "digest", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counts(model)
        for batch in (part for whole in batches for part in by_size(whole)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(count(batch.column(0)), pa.int64())], ["digest", "n_tokens"]
            )

    counted = missing.select("text", "digest").mapInArrow(run, COUNTS)
    counted.write.mode("append").parquet(folder)
    # Two jobs that ran at once may both have added a text.
    known = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    lengths = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return lengths.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
