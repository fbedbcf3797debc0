"""Approximate operators stay within their stated error bounds."""

import duckdb
import pytest
from pyspark.sql import functions as F

from visitlens.config import FeatureConfig
from visitlens.operators import categories as C
from visitlens.operators import outliers as O
from visitlens.plans import jobs


def test_approx_top_k_bounds(spark, medium_dir):
    cfg = FeatureConfig()
    sessions = jobs.tables(spark, medium_dir)["sessions"].repartition(6)
    n_rows = sessions.count()
    cols = [c for c in cfg.list_columns if c != "geo_city"]
    pairs = C.counted_values(sessions, cols, cfg)
    exact = {(r["column_name"], r["value"]): r["n"] for r in C.value_counts(sessions, cols, cfg).collect()}
    got = C.approx_top_k_values(pairs, {c: cfg.top_k(c) for c in cols}).collect()
    for c in cols:
        listed = {r["value"]: r["n"] for r in got if r["column_name"] == c}
        k = cfg.top_k(c)
        ranked = sorted((n for (cc, _), n in exact.items() if cc == c), reverse=True)
        kth = ranked[k - 1] if len(ranked) >= k else 0
        for v, n in listed.items():
            assert abs(exact[(c, v)] - n) <= 0.001 * n_rows
        for (cc, v), n in exact.items():
            if cc == c and n > kth + 0.002 * n_rows:
                assert v in listed


def test_approx_top_k_with_tiny_sketches(spark):
    rows = [("x", f"v{i % 50}") for i in range(5000)] + [("x", "hot")] * 3000
    pairs = spark.createDataFrame(rows, "column_name string, value string").repartition(4)
    top = C.approx_top_k_values(pairs, {"x": 1}, tracked=40).collect()
    assert [r["value"] for r in top] == ["hot"]
    assert abs(top[0]["n"] - 3000) <= 3.5 / 40 * 8000


def test_approx_quantile_rank_error(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/sessions.parquet").select("visit_number")
    approx = O.approx_quantile_thresholds(df, {"t": "visit_number"}, 0.99, 10000).collect()[0]["t"]
    vals = sorted(r[0] for r in df.where(F.col("visit_number").isNotNull()).collect())
    n = len(vals)
    lo, hi = vals[int(0.989 * n)], vals[min(n - 1, int(0.991 * n))]
    assert lo <= approx <= hi


def test_approx_distinct_clients(spark, medium_dir):
    got = {r["utm_source"]: r["clients"] for r in jobs.approx_distinct_clients_by_source(spark, medium_dir).collect()}
    exact = dict(duckdb.sql(
        f"SELECT coalesce(utm_source, '(none)'), count(DISTINCT client_id) FROM '{medium_dir}/sessions.parquet' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == pytest.approx(v, rel=0.05)
