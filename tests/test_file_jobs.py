"""CSV in, model bundle, CSV out: the file-based train and score jobs."""

import csv
import glob
import os
import tempfile

from visitlens import storage
from visitlens.plans import model_jobs
from visitlens.plans import training as TR


def test_train_and_score_csv(spark, small_dir):
    work = tempfile.mkdtemp(prefix="visitlens-files-")
    for name in ("sessions", "hits", "new_sessions", "new_hits"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.option("header", True).csv(
            f"{work}/{name}"
        )
    cfg = TR.TrainingConfig(tree_count=3)
    summary = model_jobs.train_from_files(spark, f"{work}/sessions", f"{work}/hits", f"{work}/bundle", cfg).collect()
    assert sum(r["selected"] for r in summary) == 1
    scores = model_jobs.score_files(
        spark, f"{work}/new_sessions", f"{work}/new_hits", f"{work}/bundle", f"{work}/out"
    ).collect()
    new = spark.read.parquet(f"{small_dir}/new_sessions.parquet").select("session_id", "client_id").collect()
    assert sorted((r["session_id"], r["client_id"]) for r in scores) == sorted(map(tuple, new))
    assert all(r["Prediction"] == (1 if r["Probability_of_1"] > 0.5 else 0) for r in scores)
    header = next(csv.reader(open(glob.glob(os.path.join(work, "out", "part-*.csv"))[0])))
    assert header == ["session_id", "client_id", "Prediction", "Probability_of_1"]


def test_written_scores_keep_ids_unchanged(spark, tmp_path):
    # Made-up ids with everything that CSV treats specially.
    ids = [" a1 ", 'say "hi"', "a,b", "two\nlines", "back\\slash", "", None, "007.50"]
    rows = [(i, i, 1, 0.75) for i in ids]
    scores = spark.createDataFrame(rows, TR.PREDICTION_SCHEMA)
    got = model_jobs.write_scores(scores, str(tmp_path / "scores")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_newest_export_is_current(spark):
    scores = spark.createDataFrame([("a", "b", 0, 0.25)], TR.PREDICTION_SCHEMA)
    for _ in range(2):
        path = storage.new_export(spark, "test-scores")
        model_jobs.write_scores(scores, path)
        assert storage.current_export(spark, "test-scores") == path


def test_new_file_in_a_partition_folder_asks_for_a_new_model(spark, small_dir, tmp_path):
    for name in ("sessions", "hits"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(20)
        rows.write.parquet(str(tmp_path / f"{name}.parquet" / "day=1"))
    before = model_jobs.model_path(spark, str(tmp_path))
    assert model_jobs.model_path(spark, str(tmp_path)) == before
    rows.write.mode("append").parquet(str(tmp_path / "hits.parquet" / "day=1"))
    assert model_jobs.model_path(spark, str(tmp_path)) != before
