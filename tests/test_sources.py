"""CSV and parquet reads: columns by name, declared types, missing tokens."""

import os
import tempfile

from visitlens.sources.readers import read_hits, read_sessions


def test_csv_sessions_keep_ids_and_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="visitlens-csv-")
    path = os.path.join(folder, "sessions.csv")
    # Made-up visit rows; the header order differs from the schema and one column is extra.
    with open(path, "w") as fh:
        fh.write("client_id,session_id,extra,visit_number,utm_source,geo_city,visit_date\n")
        fh.write('123456789.1234567890,1.2.3,x,3,NA,"Zürich, old town",2022-05-01\n')
        fh.write("42.1,4.5.6,y,NaN,(none),,N/A\n")
    rows = read_sessions(spark, path).collect()
    assert rows[0]["client_id"] == "123456789.1234567890" and rows[0]["session_id"] == "1.2.3"
    assert rows[0]["utm_source"] is None and rows[0]["geo_city"] == "Zürich, old town"
    assert rows[0]["visit_number"] == 3 and rows[0]["utm_keyword"] is None
    assert rows[1]["visit_number"] is None and rows[1]["utm_source"] == "(none)"
    assert rows[1]["geo_city"] is None and rows[1]["visit_date"] is None
    assert len(rows[0]) == 18


def test_csv_hits_ignore_stored_target(spark):
    folder = tempfile.mkdtemp(prefix="visitlens-csv-")
    path = os.path.join(folder, "hits.csv")
    with open(path, "w") as fh:
        fh.write("session_id,hit_number,hit_time,event_action,target,hit_page_path\n")
        fh.write("1.2.3,41,597331.0,sub_submit_success ,1,autohub.example/cars/all/kia/rio\n")
    row = read_hits(spark, path).collect()[0]
    assert row["hit_number"] == 41 and row["hit_time"] == 597331.0
    assert row["event_action"] == "sub_submit_success " and "target" not in row.asDict()


def test_parquet_keeps_text(spark, small_dir):
    df = read_sessions(spark, f"{small_dir}/sessions.parquet")
    assert [f.dataType.simpleString() for f in df.schema.fields][:5] == ["string"] * 4 + ["bigint"]
