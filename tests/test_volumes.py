"""How much is written and shuffled, on made-up rows."""

from __future__ import annotations

import datetime as dt
from civicflow.operators.transforms import add_fields
from civicflow.sinks import files, paths


def test_text_outputs_are_compressed_unless_told_otherwise(spark, tmp_path):
    rows = spark.createDataFrame([("b1", "x", 1), ("b2", "y", 2), ("b2", None, 3)], "file_id string, v string, n int")
    for name, options, ending in (("plain", {"compression": "none"}, ".json"), ("packed", None, ".json.gz")):
        out = f"{tmp_path}/{name}"
        files.write_files(rows, out, "json", "append", ["b1", "b2"], partition_by="n", options=options)
        assert all(f.endswith(ending) for f, _ in paths.data_files(spark, out))
        assert sorted(map(tuple, spark.read.schema("v string, n int").json(out).collect()), key=repr) == [("x", 1), ("y", 2), (None, 3)]


def test_one_file_per_batch_and_partition_without_sorting(spark, tmp_path):
    rows = spark.range(600).selectExpr("concat('b', id % 3) AS file_id", "id AS v", "id % 50 AS p")
    out = f"{tmp_path}/parts"
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    files.write_files(rows, out, "json", "append", ["b0", "b1", "b2"], partition_by="p", single_file=True)
    assert len(paths.data_files(spark, out)) == 150
    assert sorted(r.v for r in spark.read.json(out).collect()) == list(range(600))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def exchanges(df):
    """The shuffles in the plan of ``df`` as it is before it runs, those of broadcasts not counted."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")


MANIFEST = "file_name string, period string, revision int, received_at timestamp"
ROWS = "source_file string, provincia string, municipio string, sexo string, total string"


def test_totals_of_a_batch_are_broadcast_and_keys_not_copied(spark):
    rows = spark.createDataFrame([("a", "m", "1"), ("a", "m", "2"), ("a", None, "3"), ("a", None, "3"), ("b", "m", "4")], "file_id string, municipio string, total string")
    out = add_fields(rows, [{"name": "n", "expression": "count(*) OVER ()"}, {"name": "k", "expression": "count(*) OVER (PARTITION BY municipio)"}])
    assert sorted((r.file_id, r.total, r.n, r.k) for r in out.collect()) == [("a", "1", 4, 2), ("a", "2", 4, 2), ("a", "3", 4, 2), ("a", "3", 4, 2), ("b", "4", 1, 1)]
    first = add_fields(rows, [{"name": "n", "expression": "count(*) OVER ()"}])
    plan = first._jdf.queryExecution().toString()
    assert "strategy=broadcast" in plan
    assert "__wp0#" not in out._jdf.queryExecution().optimizedPlan().toString()
