"""Packing of tokenised documents into training sequences of fixed length.

Every task keeps a fixed number of open windows. A document goes to the window
that it fills best; if none has room, the fullest window is closed and a new
one opened. The windows that stay open at the end of a task are merged with
those of neighbouring tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import by_size, saved
from visitlens.llm.tokens import byte_bpe

PIECE = (
    "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "window bigint, offset bigint, open boolean"
)
#: Tasks whose open windows are merged together.
NEIGHBOURS = 64


class Windows:
    """The open windows of a task, ordered by free room."""

    def __init__(self, length: int, most: int, first: int) -> None:
        self.length, self.most, self.next = length, most, first
        self.free: list[tuple[int, int]] = []

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset for ``size`` tokens, fewer than a whole window."""
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                self.free.pop(0)
            room, window = self.length, self.new()
        if room > size:
            insort(self.free, (room - size, window))
        return window, self.length - room


def _merge(windows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Put whole windows together, the longest first, each where it fits best."""
    free: list[tuple[int, int]] = []
    rows = []
    for window, used in sorted(zip(windows["window"], windows["used"]), key=lambda x: (-x[1], x[0])):
        at = bisect_left(free, (used, -1))
        room, sequence = free.pop(at) if at < len(free) else (length, window)
        rows.append((window, sequence, length - room))
        if room > used:
            insort(free, (room - used, sequence))
    return pd.DataFrame(rows, columns=["window", "sequence_id", "shift"])


def pack(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, open_windows: int = 64
) -> DataFrame:
    """Pieces of all documents, placed in sequences of ``length`` tokens.

    A document is the ids of its whole text and then ``end_id``; a null text is
    empty. ``tokenizer`` is the path of a byte-level BPE vocabulary. Documents
    longer than a sequence fill whole ones first. Returns ``doc_id``, ``start``
    (ids of the document before the piece), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed each time they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer)
        windows = Windows(length, open_windows, TaskContext.get().partitionId() << 32)
        for batch in (part for whole in batches for part in by_size(whole)):
            ids, counts = encode(pc.fill_null(batch.column(0), ""))
            rows, ends = [], np.cumsum(counts).tolist()
            for place, (end, count) in enumerate(zip(ends, counts.tolist())):
                doc = np.append(ids[end - count : end], end_id).astype("<u4")
                for start in range(0, count + 1, length):
                    piece = doc[start : start + length]
                    whole = len(piece) == length
                    window, offset = (windows.new(), 0) if whole else windows.place(len(piece))
                    crc = zlib.crc32(piece.tobytes())
                    rows.append((place, start, len(piece), crc, count + 1, window, offset, not whole))
            places, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(places)), *map(pa.array, columns)],
                ["doc_id", *(part.split()[0] for part in PIECE.split(", "))],
            )

    pieces = saved(docs.select("text", "doc_id").mapInArrow(run, f"doc_id {kind}, {PIECE}"), "pieces")
    # A window that got no whole piece may still have room.
    used = pieces.where("open").groupBy("window").agg(F.sum("length").alias("used"))
    moved = (
        used.where(F.col("used") < length)
        .groupBy(F.floor(F.shiftright("window", 32) / NEIGHBOURS))
        .applyInPandas(
            lambda group: _merge(group, length), "window bigint, sequence_id bigint, shift bigint"
        )
    )
    return pieces.join(moved, "window", "left").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.coalesce("sequence_id", "window").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
