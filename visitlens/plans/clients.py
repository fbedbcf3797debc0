"""What clients do over several visits: history, audience and the sources that led to a conversion.

One client may hold a large share of all visits, so nothing here gathers a
client's visits in one task: they are counted by day first, or ranked in ranges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.functions.expressions import parse_visit_date
from visitlens.operators.categories import ranked_running_sum
from visitlens.operators.quality import deduplicate_sessions
from visitlens.operators.rollup import car_hits, session_label

#: Traffic sources whose transitions may be solved as one matrix (200 MB).
MOST_SOURCES = 5000
#: Registers of a day's summary, as a power of two. The standard error is below 1 %.
SUMMARY_BITS = 14


def client_history(sessions: DataFrame, hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """What was known about each visit's client from earlier days.

    One row per visit id: ``earlier_visits``, ``earlier_conversions``,
    ``earlier_cars`` (different ones) and ``days_since_last_visit``. Visits of
    the same day or without a readable day are never earlier ones, and a visit
    without a readable day or client has no history (nulls).
    """
    visits = deduplicate_sessions(sessions).select(
        "session_id", "client_id", parse_visit_date("visit_date", cfg.date_format).alias("visit_day")
    )
    dated = visits.where("visit_day IS NOT NULL")
    by_day = (
        dated.join(session_label(hits, cfg), "session_id", "left")
        .groupBy("client_id", "visit_day")
        .agg(F.count("*").alias("visits"), F.sum(F.coalesce("target", F.lit(0))).alias("conversions"))
    )
    # A car counts once, from the day on which the client first saw it.
    cars = car_hits(hits, cfg).select("session_id", "full_model").distinct()
    new_cars = (
        cars.join(dated, "session_id")
        .groupBy("client_id", "full_model")
        .agg(F.min("visit_day").alias("visit_day"))
        .groupBy("client_id", "visit_day")
        .agg(F.count("*").alias("cars"))
    )
    # A client has at most one row for each day of the calendar.
    order = Window.partitionBy("client_id").orderBy("visit_day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("bigint")
    history = by_day.join(new_cars, ["client_id", "visit_day"], "left").select(
        "client_id",
        "visit_day",
        total("visits").alias("earlier_visits"),
        total("conversions").alias("earlier_conversions"),
        total("cars").alias("earlier_cars"),
        F.date_diff("visit_day", F.lag("visit_day").over(order)).alias("days_since_last_visit"),
    )
    return visits.join(history, ["client_id", "visit_day"], "left").select(
        "session_id", "client_id", "earlier_visits", "earlier_conversions", "earlier_cars", "days_since_last_visit"
    )


def add_daily_clients(sessions: DataFrame, path: str, cfg: FeatureConfig = FeatureConfig()) -> None:
    """Append a summary of the clients of each day in ``sessions`` to the table at ``path``.

    Summaries of one day merge, and a client counts once however often it is
    added. So a batch may overlap earlier ones or be added again after a failure.
    """
    days = sessions.select("client_id", parse_visit_date("visit_date", cfg.date_format).alias("visit_day"))
    summary = F.hll_sketch_agg("client_id", F.lit(SUMMARY_BITS)).alias("clients")
    days.where("visit_day IS NOT NULL").groupBy("visit_day").agg(summary).write.mode("append").parquet(path)


def rolling_audience(spark: SparkSession, path: str, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """About how many different clients came on each day and in the ``periods`` of days that end with it.

    Reads only the summaries that :func:`add_daily_clients` has stored. Days
    without visits have no row, but count as days of a period.
    """
    stored = spark.read.schema("visit_day date, clients binary").parquet(path)
    age = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    reached = stored.select("visit_day", "clients", age).withColumn("visit_day", F.date_add("visit_day", F.col("age")))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("clients")))).alias(f"clients_{days}d")
        for days in periods
    ]
    return reached.groupBy("visit_day").agg(*counts, F.min("age").alias("age")).where("age = 0").drop("age")


def journey_steps(
    sessions: DataFrame, hits: DataFrame, cfg: FeatureConfig = FeatureConfig()
) -> tuple[DataFrame, DataFrame]:
    """How often a step leads from one traffic source to the next, and the clients of each source.

    A client's journey goes through the sources of its visits, by visit number
    (null last) and id, up to the first one that converts. It starts at null and
    ends with ``converted`` set. Visits without a client are left out.
    """
    source = F.coalesce("utm_source", F.lit(cfg.campaign_null)).alias("source")
    place = F.struct(F.col("visit_number").isNull().alias("unnumbered"), "visit_number", "session_id")
    visits = (
        deduplicate_sessions(sessions)
        .where("client_id IS NOT NULL")
        .join(session_label(hits, cfg), "session_id", "left")
        .select("client_id", source, place.alias("place"), (F.coalesce("target", F.lit(0)) == 1).alias("converted"))
    )
    ends = visits.where("converted").groupBy("client_id").agg(F.min("place").alias("end"))
    journeys = visits.join(ends, "client_id", "left").where("end IS NULL OR place <= end").drop("end")
    ranked = ranked_running_sum(
        journeys.withColumn("one", F.lit(1)), [F.col("client_id"), F.col("place")], "one"
    ).select("rank", "client_id", "source", "converted")
    following = ranked.select(
        (F.col("rank") - 1).alias("rank"), F.col("client_id").alias("next_client"), F.col("source").alias("next")
    )
    same = F.col("next_client") == F.col("client_id")
    # The row before a client's first one belongs to another client, or there is none.
    steps = ranked.join(following, "rank", "full").select(
        F.explode(
            F.array_compact(
                F.array(
                    F.when(
                        F.col("client_id").isNotNull(),
                        F.struct("source", F.when(same, F.col("next")).alias("next"), F.col("converted")),
                    ),
                    F.when(
                        F.col("next").isNotNull() & ~F.coalesce(same, F.lit(False)),
                        F.struct(F.lit(None).cast("string").alias("source"), "next", F.lit(False).alias("converted")),
                    ),
                )
            )
        ).alias("step")
    )
    counted = steps.groupBy("step.source", "step.next", "step.converted").agg(F.count("*").alias("n"))
    clients = ranked.select("client_id", "source").distinct().groupBy("source").agg(F.count("*").alias("clients"))
    return counted, clients


def removal_effects(steps: list[tuple], sources: list[str]) -> tuple[np.ndarray | None, int]:
    """By what share fewer journeys convert if those that reach a source are lost, and how many convert.

    That share is the chance to reach the source and convert from there, against
    the chance to convert at all. One inverse gives it for all sources.
    """
    at = {source: i for i, source in enumerate(sources)}
    moves, first, goal = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    leaving, converted = np.zeros(len(at)), 0
    for source, following, converts, n in steps:
        if source is None:
            first[at[following]] += n
            continue
        leaving[at[source]] += n
        if following is not None:
            moves[at[source], at[following]] += n
        elif converts:
            goal[at[source]] += n
            converted += n
    if not converted:
        return None, 0
    visits = np.linalg.inv(np.eye(len(at)) - moves / leaving[:, None])
    converting = visits @ (goal / leaving)
    first /= first.sum()
    return first @ visits / visits.diagonal() * converting / (first @ converting), converted


def channel_attribution(sessions: DataFrame, hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Conversions shared out among all traffic sources on the way to them.

    Journeys form a Markov chain, and a source's credit follows from how many
    conversions would be lost without it (:func:`removal_effects`). Only the
    counted steps between sources reach the driver; more than ``MOST_SOURCES``
    sources are refused, as they need grouping first.
    """
    steps, clients = journey_steps(sessions, hits, cfg)
    rows = clients.limit(MOST_SOURCES + 1).collect()
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} traffic sources: group the rare ones before sharing out conversions")
    effects, converted = removal_effects([tuple(r) for r in steps.collect()] if rows else [], [r["source"] for r in rows])
    shares = [None] * len(rows) if effects is None else effects.tolist()
    total = sum(shares) if converted else 1.0
    found = [
        (row["source"], row["clients"], share, converted * (share or 0.0) / total) for row, share in zip(rows, shares)
    ]
    kinds = "utm_source string, clients bigint, removal_effect double, credited_conversions double"
    return sessions.sparkSession.createDataFrame(found, kinds)
