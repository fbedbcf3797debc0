"""Cars to show next, learned from cars that visits looked at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.operators.rollup import car_hits


def viewed_cars(hits: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """``session_id`` and ``cars``, the different cars of a visit in order.

    Page parameters and upper case make no other car.
    """
    car = F.lower(F.substring_index("full_model", "?", 1)).alias("car")
    seen = car_hits(hits.where("session_id IS NOT NULL"), cfg).select("session_id", car)
    return seen.groupBy("session_id").agg(F.sort_array(F.collect_set("car")).alias("cars"))


def similar_cars(visits: DataFrame) -> DataFrame:
    """For each ``car`` the ``other`` cars seen with it, by falling ``score``, numbered by ``place``.

    The score is the number of visits that saw both over those that saw either.
    Visits with the same cars are counted before cars are paired, and a visit
    has at most as many cars as there are on sale.
    """
    sets = visits.groupBy("cars").agg(F.count("*").alias("n"))
    seen = sets.select(F.explode("cars").alias("car"), "n").groupBy("car").agg(F.sum("n").alias("n"))
    both = (
        sets.where(F.size("cars") > 1)
        .select(F.explode("cars").alias("car"), "cars", "n")
        .select("car", F.explode("cars").alias("other"), "n")
        .where("car <> other")
        .groupBy("car", "other")
        .agg(F.sum("n").alias("both"))
    )
    scored = (
        both.join(seen.withColumnRenamed("n", "n_car"), "car")
        .join(seen.select(F.col("car").alias("other"), F.col("n").alias("n_other")), "other")
        .select("car", "other", (F.col("both") / (F.col("n_car") + F.col("n_other") - F.col("both"))).alias("score"))
    )
    best = Window.partitionBy("car").orderBy(F.desc("score"), "other")
    return scored.withColumn("place", F.row_number().over(best))


def recommend_cars(hits: DataFrame, new_hits: DataFrame, most: int = 3, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Up to ``most`` cars for each new visit that it has not seen, most similar to one it has.

    A visit that saw k cars needs only the first k - 1 + ``most`` places of each
    car's list: k - 1 of them may be seen already, and any other car ahead of a
    candidate is a better candidate itself. Visits with the same cars get the
    same answer, which is worked out once.
    """
    visits = viewed_cars(new_hits, cfg)
    sets = visits.select("cars").distinct()
    candidates = (
        sets.select("cars", F.explode("cars").alias("car"))
        .join(similar_cars(viewed_cars(hits, cfg)), "car")
        .where((F.col("place") < F.size("cars") + most) & ~F.array_contains("cars", F.col("other")))
        .groupBy("cars", "other")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("cars").orderBy(F.desc("score"), "other")
    chosen = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return visits.join(chosen, "cars").select("session_id", "rank", F.col("other").alias("car"), "score")
