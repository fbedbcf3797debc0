"""Scans of raw logs with a declared schema.

Columns are found by name, never by position, and cast to the declared type
with ``try_cast`` so a bad value becomes null instead of failing the job.
Text files mark missing values with tokens such as ``NA`` or an empty field;
by default such tokens become null for CSV input, while parquet input keeps
its typed nulls and its text byte for byte. Extra input columns (such as a
stored label) are ignored, and a declared column absent from the input is
read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import MISSING_TOKENS
from visitlens.sources.schemas import HITS_SCHEMA, SESSIONS_SCHEMA


def _null_tokens(col: Column, tokens) -> Column:
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def conform(df: DataFrame, schema: T.StructType, tokens=()) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name.

    Text columns of the input are cleaned of missing-value tokens before any
    cast, so ``'NaN'`` in a numeric column is null rather than a float NaN.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{field.name}`")
        if tokens and isinstance(present[field.name], T.StringType):
            col = _null_tokens(col, tokens)
        if present[field.name] != field.dataType:
            col = col.try_cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)


def detect_format(spark: SparkSession, path: str) -> str:
    """``csv`` for a ``.csv`` file or a folder of them, else ``parquet``."""
    clean = path.rstrip("/")
    if clean.endswith(".csv") or clean.endswith(".csv.gz"):
        return "csv"
    if clean.endswith(".parquet"):
        return "parquet"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(clean)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(folder):
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        if any(n.endswith(".csv") or n.endswith(".csv.gz") for n in names):
            return "csv"
    return "parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    tokens=None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a log in parquet or CSV and conform it to ``schema``.

    CSV is read with a header and every column as text (no inference), then
    cast by name; doubled quotes inside quoted fields are unescaped.
    ``tokens`` lists the text values read as null; it defaults to the usual
    missing-value tokens for CSV and to none for other formats. Set
    ``multi_line`` if quoted CSV fields hold line breaks; each file is then read
    by one task, while other files are split.
    """
    fmt = fmt or detect_format(spark, path)
    if tokens is None:
        tokens = MISSING_TOKENS if fmt == "csv" else ()
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return conform(raw, schema, tokens)


def read_sessions(
    spark: SparkSession, path: str, fmt: str | None = None, tokens=None, multi_line: bool = False
) -> DataFrame:
    """The visits log: 18 columns, ``session_id`` and ``client_id`` as text."""
    return read_table(spark, path, SESSIONS_SCHEMA, fmt, tokens, multi_line)


def read_hits(
    spark: SparkSession, path: str, fmt: str | None = None, tokens=None, multi_line: bool = False
) -> DataFrame:
    """The hits log: 11 columns, ``hit_time`` double, ``hit_number`` bigint."""
    return read_table(spark, path, HITS_SCHEMA, fmt, tokens, multi_line)


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four logs of a data folder: ``<name>.parquet`` for each table."""
    base = data_dir.rstrip("/")
    return {
        "sessions": read_sessions(spark, f"{base}/sessions.parquet"),
        "hits": read_hits(spark, f"{base}/hits.parquet"),
        "new_sessions": read_sessions(spark, f"{base}/new_sessions.parquet"),
        "new_hits": read_hits(spark, f"{base}/new_hits.parquet"),
    }
