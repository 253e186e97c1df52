"""Interrupted replacements complete on the next open, and no landed or stored row is lost."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from civicflow.operators.transforms import add_fields
from civicflow.sinks import files, paths, tables


class Stopped(BaseException):
    """Stands for a killed process: no handler may catch it."""


def stop_at(monkeypatch, number: int):
    """Let ``number`` renames happen, then stop."""
    real, done = paths.rename, []

    def rename(spark, src, dst):
        if len(done) == number:
            raise Stopped
        done.append(src)
        real(spark, src, dst)

    monkeypatch.setattr(paths, "rename", rename)


@pytest.mark.parametrize("number", range(3))
def test_upsert_stopped_at_any_rename(spark, tmp_path, monkeypatch, number):
    path = f"{tmp_path}/t"
    tables.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    more = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, number)
        tables.upsert(more, path, ["k"])
    stored = {tuple(r) for r in tables.open_table(spark, path).collect()}
    assert stored == ({(1, "a"), (2, "b")} if number == 0 else {(1, "a"), (2, "c"), (3, "d")})
    tables.upsert(more, path, ["k"])
    assert {tuple(r) for r in tables.open_table(spark, path).collect()} == {(1, "a"), (2, "c"), (3, "d")}


@pytest.mark.parametrize("number", range(6))
def test_partitions_stopped_at_any_rename(spark, tmp_path, monkeypatch, number):
    path = f"{tmp_path}/p"
    rows = spark.createDataFrame([(v, p) for p in range(3) for v in (1, 2)], "v int, p int")
    files.replace_partitions(rows, path, ["p"])
    new = rows.where("p < 2").withColumn("v", F.col("v") * 10)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, number)
        files.replace_partitions(new, path, ["p"])
    files.replace_partitions(new, path, ["p"])
    stored = sorted(tuple(r) for r in spark.read.schema("v int, p int").parquet(path).collect())
    assert stored == sorted([(10, 0), (20, 0), (10, 1), (20, 1), (1, 2), (2, 2)])


def test_overwrite_rejects_a_missing_column(spark, tmp_path):
    path = f"{tmp_path}/t"
    tables.overwrite(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    with pytest.raises(tables.SchemaMismatch):
        tables.overwrite(spark.createDataFrame([(2,)], "k int"), path)
    assert [tuple(r) for r in tables.open_table(spark, path).collect()] == [(1, "a")]


def test_history_cleanup_keeps_rows_without_a_batch(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2)]
    rows = [("a", 1, days[0]), (None, 2, days[0]), ("a", 3, days[1])]
    schema = "file_id string, v int, load_date date"
    spark.createDataFrame(rows, schema).write.partitionBy("load_date").parquet(f"{tmp_path}/h")
    files.drop_superseded_loads(spark, f"{tmp_path}/h", "parquet", schema)
    assert sorted(r.v for r in spark.read.schema(schema).parquet(f"{tmp_path}/h").collect()) == [2, 3]


def test_any_window_expression_stays_within_its_batch(spark):
    rows = spark.createDataFrame([("x", "g", 1.0), ("x", "g", 3.0), ("y", "g", 6.0)], "file_id string, g string, v double")
    fields = {
        "share": "v / sum(v) OVER (PARTITION BY g)",
        "gap": "v - avg(v) OVER ()",
        "both": "sum(v) OVER (PARTITION BY g) / count(*) OVER (PARTITION BY g)",
        "note": "concat('left over (', g)",
    }
    out = add_fields(rows, [{"name": n, "expression": e} for n, e in fields.items()]).orderBy("v").collect()
    assert [tuple(r)[3:] for r in out] == [(0.25, -1.0, 2.0, "left over (g"), (0.75, 1.0, 2.0, "left over (g"), (1.0, 0.0, 6.0, "left over (g")]
