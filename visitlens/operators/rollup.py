"""Hits rolled up to visits.

The rollup reads the hits once and shuffles them once. Raw hits are first
combined per (visit, brand, model) with numeric aggregates only, which Spark
runs as a hash aggregate with map-side combining: a visit holding a large
share of all hits costs one row per car and map task, and its rows spread
over its cars. Everything after that (label, car flag, hit-number spread,
last car, exact distinct-car count) works on those per-car rows, which are
far fewer than hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.functions.expressions import (
    car_page_flag,
    conversion_flag,
    extract_item,
    item_key,
)


def hit_features(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per-hit columns: session id, hit number, conversion flag, car-page flag, brand, model."""
    brand, model = extract_item("hit_page_path", cfg.car_page_pattern)
    return hits.select(
        "session_id",
        "hit_number",
        conversion_flag("event_action", cfg.goal_actions).alias("target"),
        car_page_flag("hit_page_path", cfg.car_page_pattern).alias("is_car_page"),
        brand.alias("brand"),
        model.alias("model"),
    )


def car_hits(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Car-page hits with brand, model and their key; other hits are left out."""
    brand, model = extract_item("hit_page_path", cfg.car_page_pattern)
    return (
        hits.where(car_page_flag("hit_page_path", cfg.car_page_pattern))
        .withColumns({"brand": brand, "model": model})
        .withColumn("full_model", item_key("brand", "model"))
    )


def per_car(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Hits combined per (session, brand, model); brand and model are null off car pages.

    Numeric buffers only (max, min, a null flag), so the aggregate is hash
    based and combines map-side.
    """
    h = hit_features(hits.where(F.col("session_id").isNotNull()), cfg)
    return h.groupBy("session_id", "brand", "model").agg(
        F.max("target").alias("target"),
        F.max(F.col("is_car_page").cast("int")).alias("car"),
        F.min("hit_number").alias("min_hn"),
        F.max("hit_number").alias("max_hn"),
        F.max(F.col("hit_number").isNull().cast("int")).alias("has_null"),
    )


def _last_item_key():
    """Order of a car's latest hit: a null hit number counts as latest; ties by brand, then model."""
    no_number = F.col("has_null") == 1
    return F.struct(
        no_number.alias("no_number"),
        F.when(no_number, F.lit(None).cast("bigint")).otherwise(F.col("max_hn")).alias("hit_number"),
        F.col("brand").alias("brand"),
        F.col("model").alias("model"),
    )


def session_rollup(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """One row per non-null ``session_id`` of ``hits``, orphans included.

    Columns: ``target`` (any goal action), ``is_car_page`` (any car page),
    ``hit_range`` (max minus min hit number), ``brand`` and ``model`` of the
    last car-page hit, and ``n_unique_cars``; the last three are null for a
    visit without car pages. Repeated rows, row order and partitioning do not
    change the result.
    """
    cars = per_car(hits, cfg)
    car = F.col("brand").isNotNull()
    rolled = cars.groupBy("session_id").agg(
        F.max("target").alias("target"),
        F.max("car").alias("is_car_page"),
        (F.max("max_hn") - F.min("min_hn")).alias("hit_range"),
        F.max(F.when(car, _last_item_key())).alias("_last"),
        F.count_distinct(F.when(car, item_key("brand", "model"))).alias("_n_cars"),
    )
    seen = F.col("is_car_page") == 1
    return rolled.select(
        "session_id",
        F.col("target").cast("int").alias("target"),
        F.col("is_car_page").cast("int").alias("is_car_page"),
        F.col("hit_range").cast("bigint").alias("hit_range"),
        F.col("_last.brand").alias("brand"),
        F.col("_last.model").alias("model"),
        F.when(seen, F.col("_n_cars")).cast("bigint").alias("n_unique_cars"),
    )


def session_flags(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """``target`` and ``is_car_page`` of each visit, in one aggregate."""
    return (
        hits.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max(conversion_flag("event_action", cfg.goal_actions)).cast("int").alias("target"),
            F.max(car_page_flag("hit_page_path", cfg.car_page_pattern).cast("int")).alias("is_car_page"),
        )
    )


def session_label(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """``target`` 1 when any hit of the visit is a goal action."""
    return (
        hits.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max(conversion_flag("event_action", cfg.goal_actions)).cast("int").alias("target"))
    )


def session_saw_item(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """``is_car_page`` 1 when any hit of the visit is a car page."""
    flag = car_page_flag("hit_page_path", cfg.car_page_pattern).cast("int")
    return (
        hits.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max(flag).cast("int").alias("is_car_page"))
    )


def session_hit_range(hits: DataFrame) -> DataFrame:
    """Largest minus smallest hit number per visit; null when all numbers are null."""
    return (
        hits.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg((F.max("hit_number") - F.min("hit_number")).cast("bigint").alias("hit_range"))
    )


def session_last_item(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Brand and model of the visit's last car-page hit (visits with a car page only)."""
    cars = per_car(hits.where(car_page_flag("hit_page_path", cfg.car_page_pattern)), cfg)
    last = cars.groupBy("session_id").agg(F.max(_last_item_key()).alias("_last"))
    return last.select("session_id", F.col("_last.brand").alias("brand"), F.col("_last.model").alias("model"))


def session_distinct_items(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Exact count of distinct cars per visit (visits with a car page only).

    Written as two aggregations so the hot-session case stays partial: first
    the distinct (session, car) pairs, then a count per session.
    """
    pairs = (
        car_hits(hits.where(F.col("session_id").isNotNull()), cfg)
        .select("session_id", "full_model")
        .distinct()
    )
    return pairs.groupBy("session_id").agg(F.count("*").cast("bigint").alias("n_unique_cars"))


def ordered_item_hits(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Car-page hits sorted by session id, then hit number with nulls last.

    A global sort: Spark range-partitions on the sort keys, so the order is
    produced in parallel and no task holds more than its range.
    """
    return (
        car_hits(hits.where(F.col("session_id").isNotNull()), cfg)
        .select("session_id", "hit_number", "brand", "model")
        .orderBy(F.col("session_id").asc(), F.col("hit_number").asc_nulls_last())
    )


def item_popularity(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Views, visiting sessions and converting sessions per (brand, model).

    Car hits are first combined per (brand, model, session); the label comes
    from a per-session aggregate joined on the session id, so neither side
    ever carries more than one row per (car, session).
    """
    keyed = hits.where(F.col("session_id").isNotNull())
    per_pair = (
        car_hits(keyed, cfg)
        .groupBy("brand", "model", "session_id")
        .agg(F.count("*").alias("views"))
    )
    labels = session_label(keyed, cfg)
    joined = per_pair.join(labels, "session_id", "left")
    return joined.groupBy("brand", "model").agg(
        F.sum("views").cast("bigint").alias("hits"),
        F.count("*").cast("bigint").alias("sessions"),
        F.sum(F.coalesce(F.col("target"), F.lit(0))).cast("bigint").alias("converting_sessions"),
    )


def attach_rollup(
    sessions: DataFrame, rollup: DataFrame, how: str, item_default: str = "(not set)"
) -> DataFrame:
    """Join the rollup onto visits and fill the car defaults.

    ``how='inner'`` keeps visits with hits (training); ``how='left'`` keeps
    every visit, leaving ``is_car_page`` and ``hit_range`` null without hits
    (scoring). Brand and model default to ``item_default`` and the car count to 0.
    """
    joined = sessions.join(rollup, "session_id", how)
    return joined.withColumns(
        {
            "brand": F.coalesce(F.col("brand"), F.lit(item_default)),
            "model": F.coalesce(F.col("model"), F.lit(item_default)),
            "n_unique_cars": F.coalesce(F.col("n_unique_cars"), F.lit(0).cast("bigint")),
        }
    )
