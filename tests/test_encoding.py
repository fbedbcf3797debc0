"""Robust scaling, one-hot slots, class weights and AUC on hand-built rows."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from visitlens.operators import encoding as E
from visitlens.operators import metrics as M


def test_robust_scaler_centres_and_scales(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 10]], "x double")
    stats = E.quartile_stats(df, ["x"])["x"]
    assert (stats["median"], stats["scale"]) == (3.5, 2.5)
    model = E.ExactRobustScaler(inputCols=["x"]).fit(df)
    got = [r[0] for r in model.transform(df).select("x__scaled").collect()]
    assert got[-1] == pytest.approx(2.6)


def test_zero_iqr_keeps_rare_flag(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 0, 0, 0, 1]], "x int")
    model = E.ExactRobustScaler(inputCols=["x"]).fit(df)
    assert [r[0] for r in model.transform(df).select("x__scaled").collect()][-1] == 1.0


def test_null_imputed_with_training_minimum(spark):
    df = spark.createDataFrame([(2,), (4,), (6,), (None,)], "x int")
    model = E.ExactRobustScaler(inputCols=["x"]).fit(df)
    got = [r[0] for r in model.transform(df).select("x__scaled").collect()]
    assert got[-1] == got[0] == pytest.approx((2 - 4) / 2)


def test_one_hot_unseen_is_zero_and_null_is_last(spark):
    train = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None)], "n double, c string")
    score = spark.createDataFrame([(1.0, "a"), (1.0, "z"), (1.0, None), (1.0, "b")], "n double, c string")
    model = E.encoder_pipeline(["n"], ["c"]).fit(train)
    vecs = [r[0][1:] for r in model.transform(score).select(vector_to_array("features")).collect()]
    assert vecs == [[1.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 1.0, 0.0]]
    slots = {(r["value"]): r["slot"] for r in E.one_hot_slots(
        train.withColumn("session_id", F.lit("t")), score.withColumn("session_id", F.lit("s")), ["c"]).collect()}
    assert slots == {"a": 0, "b": 1, None: 2, "z": None}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "target int")
    rows = {r["target"]: r for r in M.class_weights(df).collect()}
    assert rows[0]["balanced_weight"] == pytest.approx(5 / 9) and rows[1]["balanced_weight"] == pytest.approx(5)
    assert rows[0]["largest_class_weight"] == 1 and rows[1]["largest_class_weight"] == 9


def test_exact_auc_with_ties(spark):
    rows = [(0.35, 1), (0.4, 1), (0.8, 1), (0.1, 0), (0.2, 0), (0.4, 0)]
    df = spark.createDataFrame(rows, "s double, target int")
    assert M.exact_auc(df, "s") == pytest.approx(5 / 6)
    by_feature = M.feature_auc(df, ["s"]).collect()[0]
    assert by_feature["auc"] == pytest.approx(5 / 6)
    assert (by_feature["positives"], by_feature["negatives"]) == (3, 3)


def test_feature_roles_order():
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("brand", T.StringType()),
                           T.StructField("hit_range", T.LongType()), T.StructField("visit_number", T.LongType()),
                           T.StructField("target", T.IntegerType())])
    assert E.feature_roles(schema) == [("visit_number", "numeric", 0), ("hit_range", "numeric", 1),
                                       ("brand", "categorical", 2)]


def test_class_weight_modes_share_ratio(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "target int")
    for mode, expected_total in (("balanced", 100.0), ("largest_class", 180.0)):
        expr, total = M.class_weight_column(df, "target", mode)
        w = {r["target"]: r["w"] for r in df.select("target", expr.alias("w")).distinct().collect()}
        assert w[1] / w[0] == pytest.approx(9.0)
        assert total == pytest.approx(expected_total)


def test_unfitted_encoder_pipeline_saves_and_loads(spark, tmp_path):
    from pyspark.ml import Pipeline

    pipe = E.encoder_pipeline(["n"], ["c"])
    pipe.write().save(str(tmp_path / "pipe"))
    loaded = Pipeline.load(str(tmp_path / "pipe"))
    names = [type(st).__name__ for st in loaded.getStages()]
    assert names == ["ExactRobustScaler", "SQLTransformer", "CategoryIndexer", "OneHotEncoder", "VectorAssembler"]
    train = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "n double, c string")
    assert loaded.fit(train).transform(train).count() == 2


def test_labels_reach_the_indexer_unchanged(spark):
    # Made-up labels: empty, with control characters, quotes and marks of patterns.
    labels = ["", "\x01", "\x01\x02|", "a.b*", "\\E\n", "\u00e9\U0001f600", E.NULL_TOKEN]
    model = E.indexer_of(labels, "v", "i")
    assert list(model.labels) == labels
    df = spark.createDataFrame([(v,) for v in [*labels, "unseen"]], "v string")
    assert [r.i for r in model.transform(df).collect()] == list(range(len(labels) + 1))
    assert list(E.indexer_of([""], "v", "i").labels) == [""]
