"""Unit and property tests of the operators on small rows built here.

All population rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicflow.functions.parsing import parse_count, parse_decimal
from civicflow.operators import checks, transforms
from civicflow.operators.register import resolve_successor_chains
from civicflow.session import fresh_dir
from civicflow.sinks import files as file_sinks
from civicflow.sinks import paths, tables

ROW = "provincia string, municipio string, sexo string, total string"

# Made-up deliveries of two years: Alba changes, Brea stops reconciling, Cañada disappears,
# Dehesa is new and lacks a part, Ejido is new with a NULL category and a zero total.
Y2024 = [
    ("Norte", "Alba", "Ambos sexos", "100"), ("Norte", "Alba", "Hombres", "48"), ("Norte", "Alba", "Mujeres", "52"),
    ("Norte", "Brea", "Ambos sexos", "30"), ("Norte", "Brea", "Hombres", "10"), ("Norte", "Brea", "Mujeres", "20"),
    ("Sur", "Cañada", "Ambos sexos", "9"), ("Sur", "Cañada", "Hombres", "4"), ("Sur", "Cañada", "Mujeres", "5"),
]
Y2025 = [
    ("Norte", "Alba", "Ambos sexos", "103"), ("Norte", "Alba", "Hombres", "48"), ("Norte", "Alba", "Mujeres", "55"),
    ("Norte", "Brea", "Ambos sexos", "31"), ("Norte", "Brea", "Hombres", "10"), ("Norte", "Brea", "Mujeres", "20"),
    ("Sur", "Dehesa", "Ambos sexos", "7"), ("Sur", "Dehesa", "Hombres", "7"), ("Sur", "Ejido", None, "0"),
]
KEYS = ["provincia", "municipio", "sexo"]


@pytest.fixture
def years(spark):
    return spark.createDataFrame(Y2024, ROW), spark.createDataFrame(Y2025, ROW)


@pytest.fixture
def batches(spark):
    rows = [("poblacion2024", *r) for r in Y2024] + [("poblacion2025", *r) for r in Y2025]
    return spark.createDataFrame(rows, "file_id string, " + ROW)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_diff_small_fixture(years):
    old, new = years
    diff = checks.snapshot_diff(old, new, KEYS, old_name="total_2024", new_name="total_2025")
    assert rows_of(diff) == sorted([
        ("Norte", "Alba", "Ambos sexos", "100", "103"), ("Norte", "Alba", "Mujeres", "52", "55"),
        ("Norte", "Brea", "Ambos sexos", "30", "31"), ("Sur", "Cañada", "Ambos sexos", "9", "0"),
        ("Sur", "Cañada", "Hombres", "4", "0"), ("Sur", "Cañada", "Mujeres", "5", "0"),
        ("Sur", "Dehesa", "Ambos sexos", "0", "7"), ("Sur", "Dehesa", "Hombres", "0", "7"),
    ], key=repr)


def test_snapshot_diff_compares_text(spark):
    a = spark.createDataFrame([("P", "M", "Hombres", "007")], ROW)
    b = spark.createDataFrame([("P", "M", "Hombres", "7")], ROW)
    assert checks.snapshot_diff(a, b, KEYS).count() == 1
    num_a = a.withColumn("total", parse_count("total"))
    num_b = b.withColumn("total", parse_count("total"))
    assert checks.snapshot_diff(num_a, num_b, KEYS, default=0).count() == 0


def test_snapshot_with_itself_has_no_diff(years):
    old, _ = years
    assert checks.snapshot_diff(old, old, KEYS).count() == 0


def test_reconcile_totals_small_fixture(years):
    _, new = years
    out = rows_of(checks.reconcile_totals(new))
    assert out == [("Norte", "Brea", 31.0, 10.0, 20.0, 30.0)]
    assert checks.reconcile_totals(new, tolerance=1.0).count() == 0


def test_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["16.932", "1.234", "1.234.567", "..", "-", " 00123 ", "1,5", None]], "t string")
    got = {r.t: (r.c, r.d) for r in df.select("t", parse_count("t").alias("c"), parse_decimal("t").alias("d")).collect()}
    assert got["16.932"] == (16932, 16.932)
    assert got["1.234.567"] == (1234567, None)
    assert got[".."] == (None, None) and got["-"] == (None, None) and got["1,5"] == (None, None)
    assert got[" 00123 "] == (123, 123.0)
    assert got[None] == (None, None)


def test_latest_per_key_is_repeatable(spark):
    rows = [("k", 1, "a"), ("k", 1, "b"), ("k", 0, "z"), (None, 2, "n1"), (None, None, "n2")]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, "key string, v int, payload string").repartition(3)
        out = {r.key: r.payload for r in transforms.latest_per_key(df, ["key"], ["v"]).collect()}
        assert out == {"k": "b", None: "n1"}


def test_add_fields_in_order_and_batch_windows(spark, batches):
    out = transforms.add_fields(batches, [
        {"name": "total", "expression": "total || '!'"},
        {"name": "seen", "expression": "total"},
        {"name": "batch_rows", "expression": "count(*) OVER ()"},
        {"name": "muni_rows", "expression": "count(*) over (partition by municipio)"},
    ])
    r = out.where("file_id = 'poblacion2024' AND municipio = 'Alba' AND sexo = 'Hombres'").first()
    assert r.seen == "48!" and r.batch_rows == 9 and r.muni_rows == 3
    assert transforms.add_fields(batches, []).collect() == batches.collect()


def test_filter_drops_null_category(batches):
    kept = transforms.filter_rows(batches, "sexo != 'Ambos sexos'")
    assert kept.count() == 11
    with pytest.raises(ValueError):
        transforms.filter_rows(batches, None)


def _table(spark, name):
    return f"{fresh_dir(spark, 'test-tables')}/{name}"


def test_upsert_batches_on_two_and_three_keys(spark, batches):
    two, three = _table(spark, "two"), _table(spark, "three")
    tables.upsert(batches, two, ["provincia", "municipio"], batch="file_id")
    tables.upsert(batches, three, KEYS, batch="file_id")
    assert tables.read_table(spark, two).count() == 5
    t3 = tables.read_table(spark, three)
    assert t3.count() == 12
    assert t3.where("municipio = 'Alba' AND sexo = 'Mujeres'").first().total == "55"


def test_upsert_twice_adds_only_null_key_rows(spark, batches):
    path = _table(spark, "t")
    src = batches.where("file_id = 'poblacion2025'")
    tables.upsert(src, path, KEYS)
    first = rows_of(tables.read_table(spark, path))
    tables.upsert(src, path, KEYS)
    second = rows_of(tables.read_table(spark, path))
    nulls = [r for r in first if r[3] is None]
    assert len(second) == len(first) + len(nulls)
    assert set(second) == set(first)


def test_upsert_replaces_repeated_target_keys(spark):
    path = _table(spark, "dup")
    spark.createDataFrame([("P", "M", "Hombres", "1"), ("P", "M", "Hombres", "2")], ROW).write.parquet(path)
    tables.upsert(spark.createDataFrame([("P", "M", "Hombres", "9")], ROW), path, KEYS)
    assert rows_of(tables.read_table(spark, path)) == [("P", "M", "Hombres", "9")] * 2


def test_sequential_merges_equal_one_batch_merge(spark, batches):
    one, seq = _table(spark, "one"), _table(spark, "seq")
    tables.upsert(batches, one, KEYS, batch="file_id")
    for bid in ("poblacion2024", "poblacion2025"):
        tables.upsert(batches.where(F.col("file_id") == bid), seq, KEYS)
    assert rows_of(tables.read_table(spark, one).drop("file_id")) == rows_of(tables.read_table(spark, seq).drop("file_id"))


def test_append_rejects_other_schema_and_keeps_table(spark, years):
    old, _ = years
    path = _table(spark, "raw")
    tables.append(old, path)
    with pytest.raises(tables.SchemaMismatch):
        tables.append(old.withColumn("notas", F.lit("x")), path)
    with pytest.raises(tables.SchemaMismatch):
        tables.append(old.withColumn("total", F.col("total").cast("int")), path)
    assert tables.read_table(spark, path).count() == 9


def test_failed_overwrite_keeps_table(spark, years):
    old, new = years
    path = _table(spark, "safe")
    tables.overwrite(old, path)
    failing = new.withColumn("total", F.expr("raise_error('boom')").cast("string"))
    with pytest.raises(Exception):
        tables.overwrite(failing, path)
    assert rows_of(tables.read_table(spark, path)) == rows_of(old)
    tables.overwrite(new, path)
    assert rows_of(tables.read_table(spark, path)) == rows_of(new)


def test_overwrite_can_read_its_own_table(spark, years):
    old, _ = years
    path = _table(spark, "self")
    tables.overwrite(old, path)
    tables.overwrite(tables.read_table(spark, path).where("sexo = 'Hombres'"), path)
    assert tables.read_table(spark, path).count() == 3


def test_file_modes(spark, batches):
    root = fresh_dir(spark, "test-files")
    ids = ["poblacion2024", "poblacion2025", "poblacion2026"]
    file_sinks.write_files(batches, f"{root}/latest", "json", "overwrite", ids)
    assert spark.read.format("json").schema(ROW).load(f"{root}/latest").count() == 0
    file_sinks.write_files(batches, f"{root}/latest2", "json", "overwrite", ids[:2])
    assert spark.read.schema(ROW).json(f"{root}/latest2").count() == 9
    file_sinks.write_files(batches, f"{root}/new", "json", "ignore", ids[:2])
    assert spark.read.schema(ROW).json(f"{root}/new").count() == 9
    with pytest.raises(file_sinks.OutputExists):
        file_sinks.write_files(batches, f"{root}/new", "json", "error", ids[:2])
    with pytest.raises(file_sinks.OutputExists):
        file_sinks.write_files(batches, f"{root}/fresh", "json", "error", ids[:2])
    assert not paths.exists(spark, f"{root}/fresh")


def test_partition_overwrite_keeps_other_partitions(spark, batches):
    root = fresh_dir(spark, "test-parts")
    seed = spark.createDataFrame([("a", "x", "y", "1"), ("b", "x", "y", "2")], ROW).withColumn("file_id", F.lit("seed"))
    file_sinks.write_files(seed, root, "parquet", "append", ["seed"], partition_by="provincia")
    b = spark.createDataFrame([("b", "m", "s", "3"), ("b", "m", "s", "4")], ROW).withColumn("file_id", F.lit("b1"))
    file_sinks.write_files(b, root, "parquet", "overwrite", ["b1"], partition_by="provincia")
    got = {(r.provincia, r.total) for r in spark.read.parquet(root).collect()}
    assert got == {("a", "1"), ("b", "3"), ("b", "4")}


def test_single_file_and_per_batch_folders(spark, batches):
    root = fresh_dir(spark, "test-single")
    file_sinks.write_files(batches, f"{root}/parts", "json", "append", ["poblacion2024", "poblacion2025"],
                           partition_by="provincia", single_file=True)
    for d in paths.list_dirs(spark, f"{root}/parts"):
        assert len(paths.data_files(spark, d)) == 2
    file_sinks.write_files(batches, f"{root}/out/{{{{ file_id }}}}", "json", "append", ["poblacion2024", "poblacion2025"])
    assert spark.read.schema(ROW).json(f"{root}/out/poblacion2025").count() == 9


def test_successor_chains_match_brute_force(spark):
    reg = [
        ("A", 2000, "B"), ("B", 2005, "C"), ("C", None, None),        # resolved in two hops
        ("D", 2001, "X"),                                             # successor not registered
        ("E", 2001, None),                                            # no successor
        ("F", 2001, "G"), ("G", 2002, None),                          # dead end after one hop
        ("H", 2001, "I"), ("I", 2002, "H"),                           # cycle
        ("J", 2001, "J"),                                             # points at itself
    ]
    df = spark.createDataFrame(reg, "cod_ine string, baja int, sucesor string")

    def brute(code):
        info = {c: (b, s) for c, b, s in reg}
        seen, cur, hops = [code], info[code][1], 0
        if cur is None:
            return (code, None, 0, False)
        while True:
            hops += 1
            if cur in seen:
                return (code, None, hops, False)
            if cur not in info:
                return (code, cur, hops, False)
            baja, nxt = info[cur]
            if baja is None:
                return (code, cur, hops, True)
            if nxt is None:
                return (code, cur, hops, False)
            seen.append(cur)
            cur = nxt

    expected = sorted(brute(c) for c, b, _ in reg if b is not None)
    got = sorted(tuple(r) for r in resolve_successor_chains(df).collect())
    assert got == expected


def test_compaction_threshold_and_clustering(spark):
    path = _table(spark, "many")
    rows = [(f"p{i % 7}", f"m{i % 53:03d}", "Hombres", str(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, ROW)
    df.repartition(40).write.parquet(path)
    assert not tables.compact_if_needed(spark, path, ["provincia", "municipio"], threshold=40)
    assert tables.compact_if_needed(spark, path, ["provincia", "municipio"], threshold=39)
    back = tables.read_table(spark, path)
    assert rows_of(back) == rows_of(df)
    assert len(paths.data_files(spark, path)) < 40


def test_compaction_limits_the_rows_of_a_file(spark, monkeypatch):
    monkeypatch.setattr(tables, "TARGET_FILE_ROWS", 500)
    # Named without a file system, in a folder whose name has an underscore.
    path = f"{_table(spark, 'many').removeprefix('file://')}/stored_rows"
    df = spark.createDataFrame([(f"p{i % 7}", f"m{i % 53:03d}", "Hombres", str(i)) for i in range(3000)], ROW)
    df.repartition(40).write.parquet(path)
    assert tables.compact_if_needed(spark, path, ["provincia", "municipio"], threshold=39)
    back = tables.read_table(spark, path)
    assert rows_of(back) == rows_of(df)
    places = [(r.file, r.provincia, r.municipio) for r in back.select(F.col("_metadata.file_name").alias("file"), "provincia", "municipio").collect()]
    assert len({file for file, _, _ in places}) == 6
    # The rows of a key lie together.
    assert sum(a != b for a, b in zip(places, places[1:])) == 7 * 53 - 1


def test_require_columns_header_checks(spark):
    df = spark.createDataFrame([("provincia;municipio;sexo;total",), ("municipio;provincia;sexo;total;notas",), ("provincia;sexo",)], "header string")
    out = df.select(*checks.require_columns(F.split("header", ";"))).collect()
    assert out[0].ok and out[0].same_order and out[0].missing == [] and out[0].extra == []
    assert out[1].ok and not out[1].same_order and out[1].extra == ["notas"]
    assert not out[2].ok and out[2].missing == ["municipio", "total"]


def test_check_summary_fails_on_request(spark, years):
    _, new = years
    rec = checks.reconcile_totals(new)
    sample = checks.check_summary(rec, ["provincia", "municipio"], n=20)
    assert [r.check_rows for r in sample.collect()] == [1]
    with pytest.raises(checks.CheckFailed):
        checks.check_summary(rec, ["provincia", "municipio"], expect="empty")


def test_data_dir_is_required():
    assert os.environ.get("TEST_DATA_DIR")


def test_sql_expression_fields_against_python(spark, small_dir):
    import json
    import math

    from civicflow.plans.checks import sql_expression_fields

    out = sql_expression_fields(spark, small_dir)
    sample = out.where("file_id = 'poblacion2025'").orderBy("provincia", "municipio", "sexo", "total").limit(50).collect()
    assert sample
    for r in sample:
        assert r.cod_ine == r.municipio.split(" ")[0] == r.json_code
        assert r.persons == int(r.total.strip().replace(".", ""))
        assert r.period == 2025 and r.period_start.isoformat() == "2025-01-01"
        assert r.log_persons == round(math.log10(r.persons + 1), 4)
        assert json.loads(r.as_json) == {"code": r.cod_ine, "sex": r.sexo_std, "n": r.persons}
        assert r.sexo_std in ("Hombres", "Mujeres")
    ranks = out.where("file_id = 'poblacion2025'").groupBy(F.substring_index("provincia", " ", 1), "sexo_std").agg(F.min("rank_in_province").alias("m"))
    assert {r.m for r in ranks.collect()} == {1}


def test_whole_partition_window_fields(spark):
    # Made-up rows; NULL partition values must form one group.
    df = spark.createDataFrame(
        [("a x", 1), ("a y", 2), ("b x", 3), (None, 4), (None, 5)], "name string, v int"
    )
    out = transforms.add_fields(df, [
        {"name": "n_all", "expression": "count(*) OVER ()"},
        {"name": "sum_prefix", "expression": "sum(v) OVER (PARTITION BY substring_index(name, ' ', 1))"},
        {"name": "v", "expression": "max(v) over (partition by name is null)"},
        {"name": "rank_v", "expression": "rank() OVER (ORDER BY v DESC)"},
    ], batch_column=None)
    assert out.columns == ["name", "v", "n_all", "sum_prefix", "rank_v"]
    got = sorted((r.name, r.v, r.n_all, r.sum_prefix) for r in out.collect() if r.name)
    assert got == [("a x", 3, 5, 3), ("a y", 3, 5, 3), ("b x", 3, 5, 3)]
    nulls = [r for r in out.collect() if r.name is None]
    assert {r.sum_prefix for r in nulls} == {9} and {r.v for r in nulls} == {5}


def test_batch_window_plan_has_no_window(spark, batches):
    out = transforms.add_fields(batches, [{"name": "batch_rows", "expression": "count(*) OVER ()"}])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert {r.batch_rows for r in out.collect()} == {9}


def test_reconcile_totals_can_include_incomplete(years):
    _, new = years
    got = {r.municipio: r for r in checks.reconcile_totals(new, include_incomplete=True).collect()}
    assert set(got) == {"Brea", "Dehesa"}
    assert got["Dehesa"].Hombres == 7.0 and got["Dehesa"].Mujeres is None
