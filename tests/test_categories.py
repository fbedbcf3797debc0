"""Category counting, top-k, cumulative share and bucketing."""

import pytest
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.operators import categories as C


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "column_name string, value string, n bigint")


def test_top_k_breaks_ties_by_value(spark):
    c = counts(spark, [("x", "a", 3), ("x", "c", 2), ("x", "b", 2)])
    got = [(r["rank"], r["value"]) for r in C.top_k_values(c, {"x": 2}).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_cumulative_share_keeps_prefix_within_bound(spark):
    c = counts(spark, [("geo_city", v, n) for v, n in [("a", 50), ("b", 30), ("c", 10), ("d", 6), ("e", 4)]])
    rows = {r["value"]: r for r in C.cumulative_share(c).collect()}
    assert [v for v in "abcde" if rows[v]["major"]] == ["a", "b", "c"]
    assert rows["c"]["running_n"] == 90 and abs(rows["c"]["running_share"] - 0.9) < 1e-12


def test_cumulative_share_top_value_above_bound(spark):
    c = counts(spark, [("geo_city", "a", 95), ("geo_city", "b", 5)])
    assert not any(r["major"] for r in C.cumulative_share(c).collect())


def test_campaign_null_loses_to_frequent_values(spark):
    rows = [(None,)] + [(f"v{i:02d}",) for i in range(15) for _ in range(2)]
    sessions = spark.createDataFrame(
        [(v, "m", "c", "a", None, None, None) for (v,) in rows],
        "utm_source string, utm_medium string, utm_campaign string, utm_adcontent string, "
        "device_brand string, geo_country string, geo_city string",
    )
    lists = C.learn_lists(sessions, FeatureConfig())
    assert "(none)" not in lists["utm_source"] and len(lists["utm_source"]) == 15
    out = sessions.select(C.bucket(F.coalesce("utm_source", F.lit("(none)")), lists["utm_source"], "other").alias("b"))
    assert sorted(r["b"] for r in out.collect())[:1] == ["other"]


def test_value_counts_skip_null_places_but_count_not_set(spark):
    sessions = spark.createDataFrame(
        [(None, None, None, None, "(not set)", None, "Kazań"), (None, None, None, None, None, "X", " Kazań")],
        "utm_source string, utm_medium string, utm_campaign string, utm_adcontent string, "
        "device_brand string, geo_country string, geo_city string",
    )
    got = {(r["column_name"], r["value"]): r["n"] for r in C.value_counts(sessions).collect()}
    assert got[("utm_source", "(none)")] == 2
    assert got[("device_brand", "(not set)")] == 1
    assert ("device_brand", None) not in got
    assert got[("geo_city", "Kazań")] == 1 and got[("geo_city", " Kazań")] == 1


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_share_of_many_values(spark, reuse):
    c = spark.range(100_000).select(
        F.lit("geo_city").alias("column_name"),
        F.format_string("v%d", "id").alias("value"),
        (F.col("id") % 7 + 1).alias("n"),
    )
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = C.cumulative_share(c)
        ranks, last, total = ranked.agg(F.count_distinct("rank"), F.max("rank"), F.max("running_n")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert (ranks, last) == (100_000, 100_000)
    assert total == c.agg(F.sum("n")).first()[0]


def test_top_k_limits_rows_before_the_shuffle(spark, capsys):
    C.top_k_values(counts(spark, [("x", "a", 3), ("y", "b", 1)]), {"x": 2, "y": 1}).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_long_city_lists_are_joined(spark, tmp_path):
    from visitlens.plans.features import FeatureState, geo_columns

    cities = spark.range(100_000).select(
        (F.col("id") + 1).alias("rank"), F.format_string("city %05d", F.lit(99_999) - F.col("id")).alias("value")
    )
    kept = C.keep_values(cities.repartition(4))
    assert isinstance(kept, C.StoredValues)
    visits = spark.createDataFrame([("city 00007",), ("city 99999",), ("elsewhere",), (None,)], "geo_city string")
    visits = visits.withColumn("geo_country", F.lit("x"))

    def features(state):
        return sorted(r[0] for r in visits.select(geo_columns(state.lists, FeatureConfig())["geo_city_new"]).collect())

    state = FeatureState({"geo_city": kept}, 1.0, 2.0)
    expected = ["city 00007", "city 99999", "other", "other"]
    assert features(state) == expected
    assert features(FeatureState.from_json(state.to_json())) == expected
    state.save(spark, f"{tmp_path}/state")
    read = FeatureState.load(spark, f"{tmp_path}/state")
    assert isinstance(read.lists["geo_city"], C.StoredValues) and features(read) == expected
    (first,) = read.lists["geo_city"].table().where("rank = 0").collect()
    assert first["value"] == "city 99999"


def test_stored_lists_give_the_same_tables(spark, small_dir, monkeypatch):
    from visitlens.plans import jobs

    def tables():
        found = [jobs.apply_vocabulary, jobs.vocabulary_coverage, jobs.learn_feature_state, jobs.prepare_scoring_table]
        return [sorted(map(str, job(spark, small_dir).collect())) for job in found]

    listed = tables()
    monkeypatch.setattr(C, "MOST_LITERALS", 3)
    assert tables() == listed
