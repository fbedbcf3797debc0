"""Removal of passages that repeat across documents.

Texts are cut into chunks where a rolling hash of the last few bytes is lowest
among its neighbours, so the same passage is cut the same way wherever it
stands and whatever was inserted before it. Chunks are compared by digest; a
run of chunks that an earlier document has too is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import row_key

#: Random 32-bit values of the gear hash, one for each byte.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, np.uint32)
#: A cut is the lowest of so many word starts on each side.
REACH = 3
#: Word starts hashed at a time.
BLOCK = 1 << 22


def cuts(text: bytes) -> np.ndarray:
    """Chunk boundaries of UTF-8 text: 0, word starts chosen by content, and the length.

    Words start after ASCII white space; a character of three or more bytes
    also starts one, which covers scripts without spaces. A long stretch that
    offers no start stays one chunk.
    """
    found = []
    for at in range(0, max(len(text), 1), BLOCK):
        before = max(0, at - 256)
        data = np.frombuffer(text, np.uint8, min(len(text), at + BLOCK + 256) - before, before)
        if len(data) < 2:
            break
        # After step k each value covers 2 ** k bytes: the gear hash of the last sixteen.
        rolled = GEAR[data]
        for k in (1, 2, 4, 8):
            rolled[k:] += rolled[:-k] << np.uint32(k)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        starts = np.flatnonzero((space[:-1] & ~space[1:]) | (data[1:] >= 0xE0)) + 1
        score = rolled[starts - 1].astype(np.int64)
        lowest = np.ones(len(starts), bool)
        for k in range(1, REACH + 1):
            lowest[k:] &= score[k:] < score[:-k]
            lowest[:-k] &= score[:-k] <= score[k:]
        chosen = starts[lowest] + before
        found.append(chosen[(chosen >= at) & (chosen < at + BLOCK)])
    return np.unique(np.concatenate([[0], *found, [len(text)]]).astype(np.int64))


def _chunks(docs: DataFrame) -> DataFrame:
    """``digest``, ``doc_id``, ``row`` and byte range of every two neighbouring chunks.

    Two chunks are compared together, so that a common word or two alone never
    match. A pair that its own document repeats is marked ``again``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for place, text in enumerate(batch.column(0)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                if not data:
                    continue
                edges = cuts(data)
                if len(edges) < 3:
                    edges = edges[[0, -1, -1]]
                view, ends = memoryview(data), edges.tolist()
                hashes = np.array([digest(view[a:b]) for a, b in zip(ends, ends[2:])], np.uint64)
                again = np.ones(len(hashes), bool)
                again[np.unique(hashes, return_index=True)[1]] = False
                for column, values in zip(
                    columns,
                    (np.full(len(hashes), place), hashes.view(np.int64), edges[:-2], edges[2:], again),
                ):
                    column.append(values)
            if columns[0]:
                places, *rest = (np.concatenate(column) for column in columns)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).take(pa.array(places)) for i in (1, 2)), *map(pa.array, rest)],
                    ["doc_id", "row", "digest", "start", "stop", "again"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("text", "doc_id", row_key("doc_id", "text").alias("row")).mapInArrow(
        run, f"doc_id {kind}, row bigint, digest bigint, start bigint, stop bigint, again boolean"
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (byte ranges) of what an earlier document, or the same one, has already.

    The document with the smallest id keeps a passage. Its digests are counted
    before they meet the chunks again, so a passage that a third of all
    documents share costs one row for each of them.
    """
    chunks = _chunks(docs)
    shared = (
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    return (
        chunks.join(shared, "digest")
        .where(F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )


def without_spans(text: str, spans: list[tuple[int, int]], min_bytes: int) -> str:
    """``text`` without the byte ranges, where joined ranges reach ``min_bytes``."""
    data = text.encode("utf-8", "surrogatepass")
    kept, done, start, stop = [], 0, 0, 0
    for a, b in [*sorted(spans), (len(data) + 1, 0)]:
        if a > stop:
            if stop - start >= min_bytes:
                kept.append(data[done:start])
                done = stop
            start = a
        stop = max(stop, b)
    return b"".join([*kept, data[done:]]).decode("utf-8", "surrogatepass")


def passage_dedup(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``docs`` without passages of ``min_bytes`` or more that an earlier document has.

    Needs ``doc_id`` and ``text``; other columns pass through, and ``n_chars``
    is brought up to date where it exists. Documents that lose their whole text
    go; null, empty and unique texts stay as they are. Rows with the same id
    count as one document and don't lose what they share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [
                text
                if spans is None or text is None
                else without_spans(text, [(s["start"], s["stop"]) for s in spans], min_bytes)
                for text, spans in zip(batch.column(at).to_pylist(), batch.column(-1).to_pylist())
            ]
            changed = pa.array([s is not None for s in batch.column(-1).to_pylist()], pa.bool_())
            columns = [*batch.columns[:-1], changed]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "__changed"])

    spans = repeated_spans(docs).withColumnsRenamed({"row": "__row", "spans": "__spans"})
    joined = (
        docs.withColumn("__row", row_key("doc_id", "text"))
        .join(spans.hint("shuffle_hash"), "__row", "left")
        .select(*docs.columns, "__spans")
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    cut = joined.mapInArrow(run, f"{kinds}, __changed boolean").where("NOT __changed OR text <> ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn(
            "n_chars",
            F.when(F.col("__changed"), F.length("text").cast(kind)).otherwise(F.col("n_chars")),
        )
    return cut.select(*docs.columns)
