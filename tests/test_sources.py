"""Reading delivered files; the files are written here with made-up rows."""

from __future__ import annotations

import gzip
import math

import pytest
from pyspark.sql import functions as F

from civicflow.plans import census
from civicflow.session import fresh_dir
from civicflow.sources.files import ConflictingTypes, MissingColumns, MissingInput, header_names, read_file, read_periods

OPTS = {"header": "true", "sep": ";"}


def _write(spark, path, text):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


@pytest.fixture
def drops(spark):
    root = fresh_dir(spark, "test-drops")
    _write(spark, f"{root}/poblacion2024.csv", "provincia;municipio;sexo;total\nNorte;Alba;Hombres;48\nNorte;Alba;Mujeres; 52 \n")
    _write(spark, f"{root}/poblacion2025.csv", "municipio;provincia;sexo;total;notas\nAlba;Norte;Hombres;49;\n")
    _write(spark, f"{root}/poblacion2025_rev1.csv", "provincia;municipio;sexo;total\nNorte;Alba;Hombres;50\n")
    _write(spark, f"{root}/poblacion2026.csv", "provincia;municipio;sexo;total\n")
    return root


def test_read_periods_matches_columns_by_name(spark, drops):
    ds = read_periods(spark, f"{drops}/poblacion{{{{year}}}}*.csv", ["2024", "2025", "2026"], "csv", OPTS)
    assert ds.batch_ids == ["poblacion2024", "poblacion2025", "poblacion2025_rev1", "poblacion2026"]
    got = {(r.file_id, r.provincia, r.municipio, r.total) for r in ds.df.collect()}
    assert ("poblacion2025", "Norte", "Alba", "49") in got
    assert ("poblacion2024", "Norte", "Alba", " 52 ") in got
    assert {r.file_id for r in ds.df.collect()} == {"poblacion2024", "poblacion2025", "poblacion2025_rev1"}
    assert "notas" in ds.df.columns


def test_read_periods_keeps_spaces_when_asked(spark, drops):
    opts = {**OPTS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    ds = read_periods(spark, f"{drops}/poblacion{{{{ year }}}}.csv", ["2024"], "csv", opts)
    assert {r.total for r in ds.df.collect()} == {"48", " 52 "}


def test_required_columns_stop_the_load(spark, drops):
    _write(spark, f"{drops}/poblacion2027.csv", "provincia;sexo;total\nNorte;Hombres;1\n")
    with pytest.raises(MissingColumns):
        read_periods(spark, f"{drops}/poblacion{{{{ year }}}}.csv", ["2024", "2027"], "csv", OPTS,
                     required=["provincia", "municipio", "sexo", "total"])


def test_missing_inputs_and_periods(spark, drops):
    with pytest.raises(MissingInput):
        read_periods(spark, f"{drops}/poblacion{{{{ year }}}}.csv", ["1990"], "csv", OPTS)
    with pytest.raises(ValueError):
        read_periods(spark, f"{drops}/poblacion{{{{ year }}}}.csv", [], "csv", OPTS)
    with pytest.raises(MissingInput):
        read_file(spark, f"{drops}/nothing-here", "parquet")


def test_same_file_name_in_two_folders(spark):
    root = fresh_dir(spark, "test-dirs")
    for y in ("9", "10"):
        _write(spark, f"{root}/{y}/data.csv", f"provincia;municipio;sexo;total\nP;M;Hombres;{y}\n")
    ds = read_periods(spark, f"{root}/{{{{ year }}}}/data.csv", ["9", "10"], "csv", OPTS)
    assert len(ds.batch_ids) == 2
    assert sorted(r.total for r in ds.df.collect()) == ["10", "9"]


def test_conflicting_types_are_rejected(spark):
    root = fresh_dir(spark, "test-types")
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(f"{root}/t1.parquet")
    spark.createDataFrame([("a", "x")], "k string, v string").write.parquet(f"{root}/t2.parquet")
    with pytest.raises(ConflictingTypes):
        read_periods(spark, f"{root}/t{{{{ year }}}}.parquet", ["1", "2"], "parquet")


def test_approx_distinct_within_five_percent(spark, small_dir):
    est = {(r.period, r.prov_code): r.municipalities
           for r in census.approx_distinct_municipalities_by_province(spark, small_dir).collect()}
    std = census.standardize_rows(spark, small_dir).where(F.col("cod_ine").rlike("^[0-9]{9}$"))
    exact = {(r.period, r.prov_code): r.n for r in std.groupBy("period", "prov_code").agg(F.countDistinct("cod_ine").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_tolerance(spark, small_dir):
    got = census.approx_population_quantiles_by_province(spark, small_dir).collect()
    pop = census.effective_counts(spark, small_dir).where("sexo = 'Ambos sexos' AND period = 2025")
    values = {}
    for r in pop.collect():
        values.setdefault(r.prov_code, []).append(r.persons)
    for r in got:
        vals = sorted(values[r.prov_code])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= tol


def test_compressed_deliveries_are_read_like_plain_ones(spark, tmp_path):
    with gzip.open(tmp_path / "poblacion2024 (1).csv.gz", "wt") as out:
        out.write("municipio;provincia\nAlba;Norte\n")
    (tmp_path / "poblacion2025.csv").write_text("provincia;municipio\nSur;Brezo\n")
    ds = read_periods(spark, f"{tmp_path}/poblacion{{{{ year }}}}*.csv*", ["2024", "2025"], "csv", OPTS, provenance=True)
    assert ds.batch_ids == ["poblacion2024 (1)", "poblacion2025"]
    found = ds.df.select("file_id", "file_name", "provincia", "municipio").collect()
    assert sorted(map(tuple, found)) == [("poblacion2024 (1)", "poblacion2024 (1).csv", "Norte", "Alba"), ("poblacion2025", "poblacion2025.csv", "Sur", "Brezo")]
    assert header_names(spark, f"{tmp_path}/poblacion2024 (1).csv.gz", OPTS) == ["municipio", "provincia"]
