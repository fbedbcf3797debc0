"""The visit rollup on hand-built hits."""

from pyspark.sql import functions as F

from visitlens.operators import rollup as R
from visitlens.sources.schemas import HITS_SCHEMA

H = "autohub.example/cars/all"


def hits(spark, rows):
    """rows: (session_id, hit_number, path, action)."""
    full = [(s, "2022-05-01", None, n, "event", None, p, "c", a, None, None) for s, n, p, a in rows]
    return spark.createDataFrame(full, HITS_SCHEMA)


def by_id(df):
    return {r["session_id"]: r.asDict() for r in df.collect()}


def test_last_car_distinct_cars_and_range(spark):
    h = hits(spark, [("s", 9, f"{H}/kia/rio", None), ("s", 2, f"{H}/kia/rio", None),
                     ("s", 5, f"{H}/vw/polo", "sub_submit_success"), ("s", 12, "autohub.example/", None)])
    r = by_id(R.session_rollup(h))["s"]
    assert (r["brand"], r["model"], r["n_unique_cars"], r["hit_range"]) == ("kia", "rio", 2, 10)
    assert (r["target"], r["is_car_page"]) == (1, 1)


def test_single_non_car_hit(spark):
    r = by_id(R.session_rollup(hits(spark, [("s", 3, "autohub.example/", "x")])))["s"]
    assert (r["is_car_page"], r["hit_range"], r["brand"], r["model"], r["n_unique_cars"], r["target"]) == (
        0, 0, None, None, None, 0)


def test_tied_hit_numbers_take_greater_item(spark):
    h = hits(spark, [("s", 4, f"{H}/audi/a4", None), ("s", 4, f"{H}/vw/golf", None), ("s", 1, f"{H}/zz/z", None)])
    r = by_id(R.session_rollup(h))["s"]
    assert (r["brand"], r["model"]) == ("vw", "golf")


def test_null_hit_number_counts_as_latest(spark):
    h = hits(spark, [("s", 40, f"{H}/kia/rio", None), ("s", None, f"{H}/audi/a4", None)])
    r = by_id(R.session_rollup(h))["s"]
    assert (r["brand"], r["model"], r["hit_range"]) == ("audi", "a4", 0)


def test_null_session_and_repeats(spark):
    rows = [(None, 1, f"{H}/kia/rio", "sub_submit_success"), ("a", 1, f"{H}/kia/rio", None),
            ("a", 1, f"{H}/kia/rio", None), ("a", 2, f"{H}/Kia/rio", None)]
    out = by_id(R.session_rollup(hits(spark, rows)))
    assert set(out) == {"a"}
    assert out["a"]["n_unique_cars"] == 2 and out["a"]["target"] == 0


def test_parts_agree_with_rollup_and_partitioning(spark, small_dir):
    from visitlens.sources.readers import read_hits

    h = read_hits(spark, f"{small_dir}/hits.parquet")
    whole = sorted(map(tuple, R.session_rollup(h).collect()))
    shuffled = sorted(map(tuple, R.session_rollup(h.repartition(7, F.rand(3))).collect()))
    assert whole == shuffled
    parts = by_id(R.session_last_item(h))
    counts = by_id(R.session_distinct_items(h))
    for row in R.session_rollup(h).collect():
        if row["is_car_page"] == 1:
            assert parts[row["session_id"]]["brand"] == row["brand"]
            assert counts[row["session_id"]]["n_unique_cars"] == row["n_unique_cars"]


def test_rollup_plan_has_no_python_and_one_hits_scan(spark, small_dir):
    from visitlens.sources.readers import read_hits

    plan = R.session_rollup(read_hits(spark, f"{small_dir}/hits.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan parquet") == 1
