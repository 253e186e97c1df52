"""Stored tables: types of keys, maps, versions, new columns and changes to two tables at once, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from civicflow.plans import maintenance
from civicflow.sinks import files, tables
from civicflow.sources.files import batch_ids, read_periods
from tests.test_recovery import Stopped, stop_at

KEYED = "provincia string, municipio string, sexo string, total string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_times_an_hour_apart_are_two_keys_at_a_clock_change(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        before, after = (spark.sql(f"SELECT timestamp_seconds({s}) AS k, '{v}' AS v") for s, v in ((1761436800, "old"), (1761440400, "new")))
        assert before.select(F.col("k").cast("string")).first() == after.select(F.col("k").cast("string")).first()
        tables.overwrite(before, f"{tmp_path}/t")
        tables.upsert(after, f"{tmp_path}/t", ["k"])
        assert sorted(r.v for r in tables.read_table(spark, f"{tmp_path}/t").collect()) == ["new", "old"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upsert_with_maps_takes_metadata_as_the_version(spark, tmp_path):
    schema = "k int, v string, _metadata struct<at: int, file: string>, details map<string, string>"
    tables.upsert(spark.createDataFrame([(1, "a", None, None), (2, "b", None, {"x": "y"}), (None, "n", None, None)], schema), f"{tmp_path}/t", ["k"])
    more = [(1, "z", (1, "f"), {"n": "1"}), (1, "c", (2, "f"), {"n": "2"}), (1, "y", (2, "e"), None), (1, "x", None, None), (3, "d", (0, "f"), {}), (None, "m", (0, "f"), {"q": "r"})]
    tables.upsert(spark.createDataFrame(more, schema), f"{tmp_path}/t", ["k"])
    found = tables.read_table(spark, f"{tmp_path}/t").select("k", "v", "details")
    assert rows_of(found) == sorted(
        [(1, "c", {"n": "2"}), (2, "b", {"x": "y"}), (3, "d", {}), (None, "n", None), (None, "m", {"q": "r"})], key=repr
    )


def test_append_extends_columns_and_refuses_conflicts(spark, tmp_path):
    path = f"{tmp_path}/t"
    tables.append(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    tables.append(spark.createDataFrame([("2026", 2)], "w string, k int"), path, extend=True)
    tables.append(spark.createDataFrame([(3, 0.5)], "k int, x double"), path, extend=True)
    stored = [(1, "a", None, None), (2, None, "2026", None), (3, None, None, 0.5)]
    for bad in ("k string", "k int, w int", "k int, W string"):
        with pytest.raises(tables.SchemaMismatch):
            tables.append(spark.createDataFrame([], bad), path, extend=True)
    with pytest.raises(tables.SchemaMismatch):
        tables.append(spark.createDataFrame([(4,)], "k int"), path)
    with pytest.raises(tables.SchemaMismatch):
        tables.overwrite(spark.createDataFrame([(4, "a")], "k int, v string"), path)
    assert rows_of(tables.read_table(spark, path)) == stored
    tables.upsert(spark.createDataFrame([(1, "b", "w", 1.5)], "k int, v string, w string, x double"), path, ["k"])
    assert rows_of(tables.read_table(spark, path)) == [(1, "b", "w", 1.5), *stored[1:]]


@pytest.mark.parametrize("number", range(7))
def test_repair_stopped_at_any_rename(spark, tmp_path, monkeypatch, number):
    table, archive = f"{tmp_path}/t", f"{tmp_path}/archive"
    day = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [("P", "1 A", "H", "5", day[0]), ("P", "1 A", "H", "4", day[1]), ("P", "2 B", "H", None, day[0]), ("P", "2 B", "H", "7", day[0]), (None, None, "H", "1", day[0]), (None, None, "H", "2", day[0])]
    tables.overwrite(spark.createDataFrame(rows, KEYED + ", load_date date"), table)
    tables.overwrite(spark.createDataFrame([("P", "2 B", "H", "3", day[2]), ("P", "3 C", "M", "3", day[2])], KEYED + ", load_date date"), archive)
    register = spark.createDataFrame([("1", None), ("2", 2001), ("2", 2002)], "cod_ine string, baja int")
    try:
        with monkeypatch.context() as patched:
            stop_at(patched, number)
            maintenance.repair_table(spark, table, archive, register)
    except Stopped:
        assert number < 6
    for _ in range(2):
        # A reader finds both tables as before or both as after.
        kept = rows_of(tables.open_table(spark, table).select("municipio", "total"))
        gone = rows_of(tables.open_table(spark, archive).select("municipio", "total"))
        assert (kept, gone) == ([("1 A", "4"), (None, "2")], [("2 B", "3"), ("3 C", "3")]) or (number == 0 and len(kept) == 6)
        maintenance.repair_table(spark, table, archive, register)
        number = 9


@pytest.mark.parametrize("number", range(8))
def test_history_cleanup_stopped_at_any_rename(spark, tmp_path, monkeypatch, number):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    rows = [("a", 1, days[0]), ("b", 2, days[0]), ("a", 3, days[1]), ("c", 4, days[1]), ("c", 5, days[2])]
    schema, path = "file_id string, v int, load_date date", f"{tmp_path}/h"
    spark.createDataFrame(rows, schema).write.partitionBy("load_date").parquet(path)
    try:
        with monkeypatch.context() as patched:
            stop_at(patched, number)
            files.drop_superseded_loads(spark, path, "parquet", schema)
    except Stopped:
        pass
    files.drop_superseded_loads(spark, path, "parquet", schema)
    assert sorted(r.v for r in spark.read.schema(schema).parquet(path).collect()) == [2, 3, 5]


def test_files_of_one_name_are_batches_of_their_own(spark, tmp_path):
    for i, folder in enumerate(("x", "y", "z/y")):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "data.csv").write_text(f"file_id;v\nown{i};{i}\n")
    ds = read_periods(spark, f"{tmp_path}/{{x,y,z/y}}/data.csv", [], "csv", {"header": "true", "sep": ";"})
    assert len(set(ds.batch_ids)) == 3 and ds.batch == "_file_id"
    assert {r.file_id: r._file_id for r in ds.df.collect()} == {f"own{i}": ds.files[p] for i, p in enumerate(sorted(ds.files))}
    paths = ["/a/x/d.csv", "/b/x/d.csv", "/a/x/d.json", "/a/e.csv"]
    ids = batch_ids(paths)
    assert len(set(ids.values())) == 4 and ids["/a/e.csv"] == "e" and ids == batch_ids(paths[::-1])
