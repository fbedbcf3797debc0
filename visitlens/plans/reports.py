"""Conversion reports over labelled visits and the training table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import CAMPAIGN_COLUMNS, CATEGORICAL_FEATURES, NUMERIC_FEATURES, FeatureConfig
from visitlens.functions.expressions import conversion_flag
from visitlens.operators.categories import bucket, is_listed
from visitlens.plans.features import date_columns
from visitlens.storage import work_dir


def conversion_rate(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows, conversions and their ratio per key combination (null keys group)."""
    return df.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("sessions"),
        F.sum("target").cast("bigint").alias("conversions"),
        (F.sum("target") / F.count("*")).cast("double").alias("conversion_rate"),
    )


def conversion_by_source_and_item_view(
    labelled: DataFrame, lists: dict[str, list[str]], cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Conversion per bucketed traffic source and car-page view.

    ``labelled`` holds visit rows joined to their rollup (``utm_source`` raw,
    ``is_car_page`` and ``target`` from the rollup).
    """
    src = bucket(
        F.coalesce(F.col("utm_source"), F.lit(cfg.campaign_null)),
        lists.get("utm_source", []),
        cfg.campaign_fallback,
    )
    return conversion_rate(
        labelled.select(src.alias("utm_source"), "is_car_page", "target"),
        ["utm_source", "is_car_page"],
    )


def conversion_by_hour_and_weekday(labelled: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Conversion per hour of day and weekday (Monday 0) of the visit."""
    dates = date_columns(cfg)
    cols = labelled.select(
        dates["visit_hour"].alias("visit_hour"),
        dates["visit_date_dayofweek"].alias("visit_date_dayofweek"),
        "target",
    )
    return conversion_rate(cols, ["visit_hour", "visit_date_dayofweek"])


def conversion_rate_by_feature_value(
    training: DataFrame, features: Iterable[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Conversion per value of each categorical feature, in one grouping.

    The table is unpivoted to (feature, value, target) and grouped once with
    map-side combining; a null value forms its own group.
    """
    features = list(features)
    long = training.select(*features, "target").unpivot(["target"], features, "feature", "value")
    return conversion_rate(long, ["feature", "value"])


def vocabulary_coverage(
    sessions: DataFrame,
    new_sessions: DataFrame,
    lists: dict[str, list[str]],
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Share of training and new visit rows whose value falls back, per list column."""

    def shares(df: DataFrame, label: str) -> DataFrame:
        outside = []
        for c in cfg.list_columns:
            value = F.col(c)
            if c in CAMPAIGN_COLUMNS:
                value = F.coalesce(value, F.lit(cfg.campaign_null))
            outside.append((~is_listed(value, lists.get(c, []))).cast("double").alias(c))
        wide = df.select(*outside).agg(*[F.avg(c).alias(c) for c in cfg.list_columns])
        return wide.unpivot([], list(cfg.list_columns), "column_name", label)

    return shares(sessions, "train_fallback_share").join(
        shares(new_sessions, "new_fallback_share"), "column_name"
    )


# Visit-count bands: first visit, 2-3, 4-10, 11-30, then more.
VISIT_BANDS = ((1, 1, "1"), (2, 3, "2-3"), (4, 10, "4-10"), (11, 30, "11-30"))


def visit_band(col="visit_number"):
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, name in VISIT_BANDS:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(c > VISIT_BANDS[-1][1], F.lit(f">{VISIT_BANDS[-1][1]}"))


def conversion_by_visit_number(labelled: DataFrame) -> DataFrame:
    """Conversion of labelled visits by the visitor's visit-count band (null band kept)."""
    return conversion_rate(labelled.select(visit_band().alias("visit_band"), "target"), ["visit_band"])


def daily_conversion_trend(labelled: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Labelled visits, conversions and rate per parsed visit date (null date kept)."""
    from visitlens.functions.expressions import parse_visit_date

    day = parse_visit_date("visit_date", cfg.date_format).alias("visit_day")
    return conversion_rate(labelled.select(day, "target"), ["visit_day"])


def conversion_after_action(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per ordinary action: visits that had it before any goal action, and how many reached one.

    Hits are reduced to the first one of each visit and action, so a busy visit
    costs one row for each different action.
    """
    firsts = (
        hits.where("session_id IS NOT NULL AND hit_number IS NOT NULL AND event_action IS NOT NULL")
        .groupBy("session_id", "event_action")
        .agg(F.min("hit_number").alias("first_hit"))
        .withColumn("is_goal", conversion_flag("event_action", cfg.goal_actions) == 1)
    )
    goal = F.min(F.when(F.col("is_goal"), F.col("first_hit"))).over(Window.partitionBy("session_id"))
    before = firsts.withColumn("goal_hit", goal).where(
        ~F.col("is_goal") & (F.col("goal_hit").isNull() | (F.col("first_hit") < F.col("goal_hit")))
    )
    reached = F.col("goal_hit").isNotNull().cast("int").alias("target")
    return conversion_rate(before.select("event_action", reached), ["event_action"])


def client_conversion_by_first_source(
    sessions: DataFrame, labels: DataFrame, cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Clients by the source of their first visit, and how many convert on any visit.

    The first visit has the smallest visit number (null last), then the
    smallest id and source. ``labels`` has ``session_id`` and ``target``.
    """
    source = F.coalesce("utm_source", F.lit(cfg.campaign_null)).alias("utm_source")
    order = F.struct(F.col("visit_number").isNull().alias("unnumbered"), "visit_number", "session_id", source)
    clients = (
        sessions.select("client_id", "session_id", order.alias("visit"))
        .join(labels, "session_id", "left")
        .groupBy("client_id")
        .agg(F.min("visit").alias("first"), F.max(F.coalesce("target", F.lit(0))).alias("target"))
    )
    by_source = conversion_rate(clients.select("first.utm_source", "target"), ["utm_source"])
    return by_source.withColumnsRenamed({"sessions": "clients", "conversions": "converting_clients"})


def feature_drift(training: DataFrame, new: DataFrame) -> DataFrame:
    """Null shares of every feature in both tables, and how far apart its distributions are.

    ``drift`` is the largest gap between the cumulative shares of a numeric
    feature (nulls left out), and half the summed differences of the value
    shares of a text feature (null is a value). Both lie between 0 and 1. Rows
    are counted by value first. Only numeric features are summed in order: they
    are capped or parts of a date, so they have few values, while texts may have
    any number.
    """
    nothing = F.lit(None)
    listed = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), nothing.cast("string").alias("text"))
            for c in NUMERIC_FEATURES
        ],
        *[
            F.struct(F.lit(c).alias("feature"), nothing.cast("double").alias("number"), F.col(c).alias("text"))
            for c in CATEGORICAL_FEATURES
        ],
    )
    values = lambda df, old: df.select(F.explode(listed).alias("v"), F.lit(old).alias("old")).select("v.*", "old")
    counts = (
        values(training, 1)
        .unionByName(values(new, 0))
        .groupBy("feature", "number", "text")
        .agg(F.sum("old").alias("train"), F.sum(1 - F.col("old")).alias("new"))
    )
    path = f"{work_dir(training.sparkSession, 'feature-values')}/counts"
    counts.write.parquet(path)
    counts = training.sparkSession.read.parquet(path)

    # One row for each feature.
    totals = counts.groupBy("feature").agg(F.sum("train").alias("all_train"), F.sum("new").alias("all_new"))
    share = lambda side: F.try_divide(F.col(side), F.col(f"all_{side}"))
    empty = F.col("number").isNull() & F.col("text").isNull()
    null_share = lambda side: F.coalesce(F.sum(F.when(empty, share(side))), F.lit(0.0))
    shares = (
        counts.join(F.broadcast(totals), "feature")
        .groupBy("feature")
        .agg(
            null_share("train").alias("train_null_share"),
            null_share("new").alias("new_null_share"),
            (F.sum(F.abs(share("train") - share("new"))) / 2).alias("moved"),
        )
    )
    everything = Window.partitionBy("feature")
    up_to = everything.orderBy("number")
    running = lambda side: F.try_divide(F.sum(side).over(up_to), F.sum(side).over(everything))
    gaps = (
        counts.where("number IS NOT NULL")
        .select("feature", F.abs(running("train") - running("new")).alias("gap"))
        .groupBy("feature")
        .agg(F.max("gap").alias("gap"))
    )
    drift = F.when(F.col("feature").isin(list(NUMERIC_FEATURES)), F.col("gap")).otherwise(F.col("moved"))
    return shares.join(gaps, "feature", "left").select(
        "feature", "train_null_share", "new_null_share", drift.alias("drift")
    )
