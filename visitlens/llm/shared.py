"""Helpers that several text operators use."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.storage import work_dir

#: Character class of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read back.

    Cuts the lineage and fixes the rows, so that later readers agree on them
    even if an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a document row, the same for rows that repeat it exactly."""
    return F.xxhash64(*[F.col(c) for c in columns])


def text_key(*columns: str) -> Column:
    """A 128-bit key (``a``, ``b``) of what the columns hold, safe to stand for it in any corpus."""
    values = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def using(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` reads it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def by_size(batch: pa.RecordBatch, column: int = 0, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of about ``most`` bytes of the text column, to bound memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def packed(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def range_edges(df: DataFrame, column: str, parts: int) -> list:
    """Values that cut ``column`` into at most ``parts`` ranges of about equal row counts.

    They come from a sample of about 64 rows for each range, however long the
    table. They only decide how evenly the work spreads, never a result.
    """
    wanted = 64 * parts
    rows = df.count()
    picked = df.select(column).sample(min(1.0, wanted / max(rows, 1)), seed=7).collect()
    values = sorted(row[0] for row in picked)
    return sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []


def range_of(edges: list) -> Callable[[Column], Column]:
    """A function that gives the number of the range in which a column's value lies."""

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(edges, value) for value in values], dtype="int32")

    return number


def partitions(df: DataFrame) -> int:
    """How many partitions the session gives a shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
