"""Data-quality reports over the raw logs.

Each report pre-aggregates before it shuffles: distinct counts group on
(column, value) with map-side combining, duplicate detection groups whole
rows first, and hit-side reports reduce hits to one row per session before
any join, so a session or value holding a large share of the rows never
lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.functions.expressions import parse_visit_date, resolution_class, visit_hour


def _invalid_flags(cfg: FeatureConfig) -> dict:
    """Columns with a parser, and the test that a non-null value fails it."""
    return {
        "visit_date": lambda c: parse_visit_date(c, cfg.date_format).isNull(),
        "visit_time": lambda c: visit_hour(c).isNull(),
        "device_screen_resolution": lambda c: resolution_class(c) == F.lit("unknown"),
    }


def column_profile(df: DataFrame, table_name: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Rows, nulls, exact distinct non-null values and unparseable values per column.

    The table is unpivoted to (column, value text, invalid flag) and grouped
    on (column, value) once, so all columns share one scan and one shuffle.
    ``invalid`` is null for columns without a parser.
    """
    checks = _invalid_flags(cfg)
    cols = df.columns
    entries = []
    for c in cols:
        value = F.col(f"`{c}`").cast("string")
        bad = checks[c](F.col(f"`{c}`")) if c in checks else F.lit(None).cast("boolean")
        entries.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"), bad.alias("bad")))
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = exploded.groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.max(F.col("bad").cast("int")).alias("bad")
    )
    report = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull() & (F.col("bad") == 1), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("_invalid"),
    )
    checked = F.col("column_name").isin(list(checks))
    return report.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows",
        "nulls",
        "distinct_values",
        F.when(checked, F.col("_invalid")).cast("bigint").alias("invalid"),
    )


def column_quality_report(tables: dict[str, DataFrame], cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """:func:`column_profile` of every table, stacked."""
    out = None
    for name, df in tables.items():
        prof = column_profile(df, name, cfg)
        out = prof if out is None else out.unionByName(prof)
    return out


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Visit ids on more than one row, with the number of different full rows.

    Repeated ids are found first, from the id column alone. Only their rows are
    then grouped whole (nulls equal to nulls) and counted per id.
    """
    repeated = sessions.groupBy("session_id").agg(F.count("*").alias("n")).where("n > 1")
    same_id = sessions["session_id"].eqNullSafe(repeated["session_id"])
    suspects = sessions.join(repeated, same_id, "left_semi")
    full = suspects.groupBy(*[F.col(f"`{c}`") for c in sessions.columns]).agg(F.count("*").alias("n"))
    per_id = full.groupBy("session_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("distinct_rows")
    )
    return per_id


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """One whole row per visit id: the one with the fewest nulls, then the greatest.

    Rows compare column by column in table order, a null below any value. Each
    task keeps its best row of an id before the shuffle.
    """
    columns = [F.col(f"`{c}`") for c in sessions.columns]
    filled = sum((c.isNotNull().cast("int") for c in columns), F.lit(0))
    best = F.max(F.struct(filled.alias("filled"), F.struct(*columns).alias("row"))).alias("best")
    return sessions.groupBy("session_id").agg(best).select("best.row.*")


def orphan_hits(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits whose session id is null or absent from the visits, grouped by id.

    Hits are reduced to one row per id before the anti join, so the join
    moves one row per session, whatever the hits per session.
    """
    per_id = hits.groupBy("session_id").agg(
        F.count("*").cast("bigint").alias("hits"),
        F.min("hit_date").alias("first_hit_date"),
        F.max("hit_date").alias("last_hit_date"),
    )
    known = sessions.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return per_id.join(known, "session_id", "left_anti")


def sessions_without_hits(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Visit rows whose id never occurs among non-null hit session ids."""
    hit_ids = hits.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return sessions.join(hit_ids, "session_id", "left_anti").select(
        "session_id", "client_id", "visit_date"
    )
