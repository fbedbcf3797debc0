"""Category lists: counting, top-k, cumulative share, and replay on new data.

All seven list columns are counted in one pass: the visits are unpivoted to
``(column_name, value)`` and grouped once, with map-side combining, so a
value held by most rows costs one row per map task. Ranking and running
shares then run on the counted table, whose size is the number of distinct
values, never on raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.config import CAMPAIGN_COLUMNS, LIST_COLUMNS, FeatureConfig
from visitlens.storage import work_dir


#: Longer lists stay in a table that is joined, instead of being written into every plan.
MOST_LITERALS = 1000


@dataclass(frozen=True)
class StoredValues:
    """A long category list, kept as a table of ``rank`` and ``value`` at ``path``."""

    path: str

    def table(self) -> DataFrame:
        return SparkSession.active().read.schema("rank bigint, value string").parquet(self.path)


def keep_values(ranked: DataFrame, most: int | None = None) -> list[str] | StoredValues:
    """The values of ``ranked`` (``rank``, ``value``) in order: a list, or a table if there are many.

    At most one value more than a list may have reaches the driver.
    """
    most = MOST_LITERALS if most is None else most
    rows = ranked.select("rank", "value").orderBy("rank").limit(most + 1).collect()
    if len(rows) <= most:
        return [row["value"] for row in rows]
    path = f"{work_dir(ranked.sparkSession, 'category-list')}/values"
    ranked.select(F.col("rank").cast("bigint").alias("rank"), "value").write.parquet(path)
    return StoredValues(path)


def is_listed(value: Column, values: Iterable[str] | StoredValues) -> Column:
    """True where ``values`` has the value. A stored list is joined; Spark broadcasts it if it is small."""
    values = values.table().select("value") if isinstance(values, StoredValues) else list(values)
    return F.lit(False) if values == [] else F.coalesce(value.isin(values), F.lit(False))


def fill_campaign_nulls(df: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Null campaign fields become ``'(none)'``; every other value is unchanged."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(cfg.campaign_null)) for c in CAMPAIGN_COLUMNS if c in df.columns}
    )


def counted_values(
    sessions: DataFrame,
    columns: Iterable[str] = LIST_COLUMNS,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """``(column_name, value)`` pairs of the list columns, one per visit row.

    Campaign nulls are filled with ``'(none)'`` and counted; nulls of the other
    columns are left out, while a literal ``'(not set)'`` is counted.
    """
    columns = list(columns)
    filled = fill_campaign_nulls(sessions.select(*columns), cfg)
    pairs = filled.unpivot([], columns, "column_name", "value")
    return pairs.where(F.col("value").isNotNull())


def value_counts(
    sessions: DataFrame,
    columns: Iterable[str] = LIST_COLUMNS,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Frequency ``n`` of each value of each list column; repeats count."""
    return (
        counted_values(sessions, columns, cfg)
        .groupBy("column_name", "value")
        .agg(F.count("*").cast("bigint").alias("n"))
    )


def value_shares(counts: DataFrame) -> DataFrame:
    """Adds ``share``: ``n`` over the counted rows of its column.

    Column totals come from a grouped sum (one row per column, a bounded
    table) joined back, so no task has to see a whole column's values.
    """
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return (
        counts.join(F.broadcast(totals), "column_name")
        .withColumn("share", F.col("n") / F.col("_total"))
        .drop("_total")
        .select("column_name", "value", "n", "share")
    )


def ranked_running_sum(df: DataFrame, order: list, value: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (from 1) and ``running`` (sum of ``value`` up to the row) in ``order``.

    A prefix sum that never gathers the table into one task: rows are
    range-partitioned on the order, summed within each range, and shifted
    by the totals of the earlier ranges (one row per range, broadcast). The
    ranges come from a sample, so the rows are written with their range number
    once and both steps read the same ranges.
    """
    spark = df.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    path = work_dir(spark, "ranges")
    df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_local_n", F.sum(value).over(local)).withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.sum(value).alias("_part_n"), F.count("*").alias("_part_rows"))
    # One row per range: a window over this small table is cheap.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_part_n").over(earlier), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_off_rows"),
    )
    joined = within.join(F.broadcast(offsets), "_part")
    return joined.withColumn("rank", F.col("_off_rows") + F.col("_local_rank")).withColumn(
        "running", (F.col("_off_n") + F.col("_local_n")).cast("bigint")
    ).drop("_part", "_local_n", "_local_rank", "_off_n", "_off_rows")


def top_k_values(counts: DataFrame, k: Mapping[str, int]) -> DataFrame:
    """The ``k[column]`` most frequent values per column, ranked from 1.

    Ties are broken by value ascending (binary order), so the list is
    deterministic. The filter on the largest k, a literal, lets Spark keep at
    most that many rows per column in each task before the final ranking.
    """
    sizes = F.create_map(*[x for c, n in k.items() for x in (F.lit(c), F.lit(n))])
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.where(F.col("column_name").isin(list(k))).withColumn(
        "rank", F.row_number().over(w)
    )
    within = (F.col("rank") <= max(k.values())) & (F.col("rank") <= sizes[F.col("column_name")])
    return ranked.where(within).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "n"
    )


def approx_top_k_values(pairs: DataFrame, k: Mapping[str, int], tracked: int = 10_000) -> DataFrame:
    """Top-k per column of ``(column_name, value)`` pairs, with estimated counts.

    Each column is condensed into one sketch of at most ``tracked`` values, so
    the shuffle does not grow with the number of distinct values. A count is off
    by at most about ``3.5 / tracked`` of the column's rows.
    """
    sketches = pairs.groupBy("column_name").agg(
        F.call_function(
            "approx_top_k", F.col("value"), F.lit(max(k.values())), F.lit(tracked)
        ).alias("top")
    )
    estimated = sketches.select("column_name", F.explode("top").alias("top")).select(
        "column_name", F.col("top.item").alias("value"), F.col("top.count").alias("n")
    )
    return top_k_values(estimated, k)


def cumulative_share(counts: DataFrame, share: str = "0.9") -> DataFrame:
    """Values ranked by frequency with running count and share.

    ``counts`` has ``value`` and ``n`` for one column. ``major`` marks the
    prefix whose running count stays within ``share`` of the total, compared
    exactly as integers (``running_n * den <= total * num`` for the share
    ``num / den``); the value that crosses the bound is out. The ranking is
    a range-partitioned prefix sum (:func:`ranked_running_sum`), so no task
    holds all values.
    """
    num, den = Decimal(share).as_integer_ratio()
    # The total is one number: computed by an aggregate and used as a literal.
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    ranked = ranked_running_sum(counts.select("value", "n"), [F.col("n").desc(), F.col("value").asc()], "n")
    return ranked.select(
        "value",
        "n",
        F.col("rank").cast("int").alias("rank"),
        F.col("running").alias("running_n"),
        (F.col("running") / F.lit(total)).cast("double").alias("running_share"),
        (F.col("running") * F.lit(den) <= F.lit(total) * F.lit(num)).alias("major"),
    )


def learn_lists(
    sessions: DataFrame, cfg: FeatureConfig = FeatureConfig()
) -> dict[str, list[str] | StoredValues]:
    """Learn the seven category lists on all visit rows in one counting job.

    Returns ``{column: values}``: top-k for the campaign, brand and country
    columns, and the major cities for ``geo_city``. The top-k lists are bounded
    by k; many cities stay in a table (:func:`keep_values`).
    """
    counts = value_counts(sessions, cfg.list_columns, cfg).persist()
    try:
        top_columns = [c for c in cfg.list_columns if c != "geo_city"]
        rows = top_k_values(counts, {c: cfg.top_k(c) for c in top_columns}).collect()
        cities = cumulative_share(counts.where(F.col("column_name") == "geo_city"), cfg.city_share)
        major = keep_values(cities.where("major"))
    finally:
        counts.unpersist()
    lists: dict[str, list[str] | StoredValues] = {c: [] for c in top_columns}
    for row in sorted(rows, key=lambda r: (r["column_name"], r["rank"])):
        lists[row["column_name"]].append(row["value"])
    return lists | {"geo_city": major}


def bucket(col, values: Iterable[str] | StoredValues, fallback: str) -> Column:
    """Keep a value found in ``values`` (exact text), else ``fallback``; null falls back."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_listed(c, values), c).otherwise(F.lit(fallback))
