"""Row-level jobs over the delivered rows: fields, filters, standard checks and quality reports.

Each job reads its tables from ``data_dir``; the ``*_SQL`` constants state the same results
in SQL for the test suite.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.parsing import code_prefix, file_id_of, is_nine_digit_code, name_after_code, parse_decimal
from civicflow.operators import checks, quality, transforms
from civicflow.operators.census import manifest
from civicflow.sources.catalog import load

log = logging.getLogger(__name__)

OLD_FILE = "poblacion2024.csv"
NEW_FILE = "poblacion2025.csv"
RUN_DATE = dt.date(2026, 1, 15)
KEYS = ["provincia", "municipio", "sexo"]
ROW = ["provincia", "municipio", "sexo", "total"]

# Fields of the field-order example: a label, the trimmed total replacing the column, and
# the length of the new total.
EXAMPLE_FIELDS = [
    {"name": "domain", "expression": "'demography'"},
    {"name": "total", "expression": "trim(total)"},
    {"name": "total_chars", "expression": "char_length(total)"},
]

# The standard filter: drop the total category, compared as exact text.
TOTALS_EXCLUDED_FILTER = "sexo != 'Ambos sexos'"


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "padron_rows")


def _file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _rows(spark, data_dir).where(F.col("source_file") == name)


def add_fields_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields added in order, the trimmed total replacing the column before it is measured."""
    return transforms.add_fields(_rows(spark, data_dir), EXAMPLE_FIELDS)


def filter_rows_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the standard predicate that drops the total category."""
    return transforms.filter_rows(_rows(spark, data_dir), TOTALS_EXCLUDED_FILTER)


def coerce_total_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text total cast to a number as the standard checks do, with a zero default."""
    rows = _rows(spark, data_dir)
    num = parse_decimal("total")
    return rows.select(*rows.columns, num.alias("total_num"), F.coalesce(num, F.lit(0.0)).alias("total_or_zero"))


def stamp_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain label, load date and the batch period stamped on every delivered row."""
    rows = _rows(spark, data_dir)
    m = manifest(load(spark, data_dir, "padron_files")).select(F.col("file_name").alias("source_file"), "period")
    joined = rows.join(m, "source_file", "left")
    stamped = transforms.stamp_load(joined, "demography", RUN_DATE, period="period")
    return stamped.select(*rows.columns, "domain", "load_date", "year")


def select_category_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's rows of the 2025 delivery with the measure renamed after the category."""
    return transforms.select_slice(_file(spark, data_dir, NEW_FILE), "sexo", "Mujeres", ["provincia", "municipio"], "total", "mujeres")


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the 2024 and 2025 deliveries on the composite key."""
    return checks.align_snapshots(_file(spark, data_dir, OLD_FILE), _file(spark, data_dir, NEW_FILE), KEYS)


def attach_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men and women rows beside each total row of the 2025 delivery."""
    return checks.attach_parts(_file(spark, data_dir, NEW_FILE), ["provincia", "municipio"], "sexo", "total")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose count text changed between 2024 and 2025 (the standard change check)."""
    return checks.snapshot_diff(
        _file(spark, data_dir, OLD_FILE), _file(spark, data_dir, NEW_FILE), KEYS,
        old_name="total_2024", new_name="total_2025", default="0",
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities whose 2025 total differs from men plus women (the standard quality check)."""
    return checks.reconcile_totals(_file(spark, data_dir, NEW_FILE))


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and a repeatable 20-row sample of the reconciliation check."""
    return checks.check_summary(
        reconcile_totals(spark, data_dir),
        ["provincia", "municipio", "Total_Ambos_Sexos", "Hombres", "Mujeres"],
        n=20,
        name="reconcile_totals",
    )


def census_check_suite(spark: SparkSession, data_dir: str, sample: int = 5) -> DataFrame:
    """The standard checks between 2024 and 2025 with pass flags, logging failing samples.

    ``columns`` counts required columns missing from the header of the new delivery (passes at 0),
    ``changes`` counts changed keys (passes above 0, as a delivery is expected to change)
    and ``quality`` counts totals that differ from men plus women (passes at 0).
    """
    listed = load(spark, data_dir, "padron_files").where(F.col("file_name") == NEW_FILE).select("header").first()
    header = listed.header.split(";") if listed else []
    missing = [c for c in checks.REQUIRED_COLUMNS if c not in header]
    results = [("columns", len(missing), not missing)]
    if missing:
        log.warning("columns missing from %s: %s", NEW_FILE, missing)
    for name, df, order, passes in (
        ("changes", snapshot_diff(spark, data_dir), KEYS, lambda n: n > 0),
        ("quality", reconcile_totals(spark, data_dir), ["provincia", "municipio"], lambda n: n == 0),
    ):
        n = df.count()
        if not passes(n):
            for row in df.orderBy(*order).take(sample):
                log.warning("%s check failing row: %s", name, row.asDict())
        results.append((name, n, passes(n)))
    return spark.createDataFrame(results, "check string, rows bigint, passed boolean")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key from the latest-received file holding it."""
    rows = _rows(spark, data_dir)
    m = manifest(load(spark, data_dir, "padron_files")).select(F.col("file_name").alias("source_file"), "received_at")
    versioned = rows.join(m, "source_file", "left").select(*KEYS, "total", "source_file", "received_at")
    return transforms.latest_per_key(versioned, KEYS, ["received_at"]).select(*KEYS, "total", "source_file")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column list of every listed file, empty files included."""
    return quality.batch_row_counts(_rows(spark, data_dir), load(spark, data_dir, "padron_files"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check of every delivered file: missing, extra and reordered columns."""
    files = load(spark, data_dir, "padron_files")
    cols = F.split("header", ";")
    return files.select("file_name", *checks.require_columns(cols))


def per_batch_window_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window fields evaluated within each delivered file, never across files."""
    rows = _rows(spark, data_dir)
    batched = rows.select(file_id_of("source_file").alias("file_id"), *ROW)
    fields = [
        {"name": "batch_rows", "expression": "count(*) OVER ()"},
        {"name": "muni_rows", "expression": "count(*) OVER (PARTITION BY municipio)"},
    ]
    return transforms.add_fields(batched, fields)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within one delivered file: harmless repeats or conflicting counts."""
    return quality.duplicate_key_report(_rows(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered twice under different names, by identical content."""
    return quality.duplicate_deliveries(_rows(spark, data_dir), load(spark, data_dir, "padron_files"))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, rejects and conflicting keys of every delivered file."""
    return quality.data_quality_scorecard(
        _rows(spark, data_dir), load(spark, data_dir, "padron_files"), load(spark, data_dir, "municipios")
    )


def target_vs_latest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, removed and changed keys if the 2025 delivery were merged into the stored table."""
    return quality.target_vs_latest_diff(load(spark, data_dir, "padron_tabla"), _file(spark, data_dir, NEW_FILE))


# User expressions of every kind Spark SQL offers, evaluated in order over each delivery:
# text, dates, arithmetic, JSON, conditionals and a window scoped to the delivered file.
EXPRESSION_FIELDS = [
    {"name": "cod_ine", "expression": "substring_index(municipio, ' ', 1)"},
    {"name": "sexo_std", "expression": "initcap(lower(trim(sexo)))"},
    {"name": "period", "expression": "CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INT)"},
    {"name": "period_start", "expression": "make_date(period, 1, 1)"},
    {"name": "persons", "expression": "try_cast(replace(trim(total), '.', '') AS BIGINT)"},
    {"name": "log_persons", "expression": "round(log10(persons + 1), 4)"},
    {"name": "size_class", "expression": "CASE WHEN persons IS NULL THEN 'unknown' WHEN persons < 1000 THEN 'small' "
                                         "WHEN persons < 50000 THEN 'medium' ELSE 'large' END"},
    {"name": "as_json", "expression": "to_json(named_struct('code', cod_ine, 'sex', sexo_std, 'n', persons))"},
    {"name": "json_code", "expression": "get_json_object(as_json, '$.code')"},
    {"name": "rank_in_province", "expression": "dense_rank() OVER (PARTITION BY substring_index(provincia, ' ', 1), sexo_std "
                                               "ORDER BY persons DESC NULLS LAST)"},
]
EXPRESSION_FILTER = "sexo_std IN ('Hombres', 'Mujeres') AND persons IS NOT NULL AND cod_ine RLIKE '^[0-9]{9}$'"


def sql_expression_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """User SQL expressions as ordered fields and as a filter predicate, per delivered file."""
    rows = _rows(spark, data_dir).select(file_id_of("source_file").alias("file_id"), "source_file", *ROW)
    return transforms.filter_rows(transforms.add_fields(rows, EXPRESSION_FIELDS), EXPRESSION_FILTER)


# --- The same results as SQL statements (DuckDB dialect, tables registered as views) -----

ADD_FIELDS_SQL = """
SELECT source_file, provincia, municipio, sexo, trim(total) AS total, 'demography' AS domain,
       CAST(length(trim(total)) AS INTEGER) AS total_chars
FROM padron_rows
"""

FILTER_ROWS_SQL = "SELECT * FROM padron_rows WHERE sexo <> 'Ambos sexos'"

_DECIMAL = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

COERCE_TOTAL_SQL = f"""
SELECT *, {_DECIMAL.format(c='total')} AS total_num, coalesce({_DECIMAL.format(c='total')}, 0.0) AS total_or_zero
FROM padron_rows
"""

STAMP_LOAD_SQL = """
SELECT r.*, 'demography' AS domain, DATE '2026-01-15' AS load_date,
       CAST(CAST(f.period AS INTEGER) AS VARCHAR) AS year
FROM padron_rows r LEFT JOIN padron_files f ON f.file_name = r.source_file
"""

SELECT_SLICE_SQL = """
SELECT provincia, municipio, total AS mujeres FROM padron_rows
WHERE source_file = 'poblacion2025.csv' AND sexo = 'Mujeres'
"""

_OLD_NEW = """
WITH o AS (SELECT * FROM padron_rows WHERE source_file = 'poblacion2024.csv'),
     n AS (SELECT * FROM padron_rows WHERE source_file = 'poblacion2025.csv'),
     a AS (SELECT coalesce(o.provincia, n.provincia) AS provincia, coalesce(o.municipio, n.municipio) AS municipio,
                  coalesce(o.sexo, n.sexo) AS sexo, o.total AS total_old, n.total AS total_new
           FROM o FULL OUTER JOIN n
             ON o.provincia = n.provincia AND o.municipio = n.municipio AND o.sexo = n.sexo)
"""

ALIGN_SNAPSHOTS_SQL = _OLD_NEW + "SELECT provincia, municipio, sexo, total_old, total_new FROM a"

SNAPSHOT_DIFF_SQL = _OLD_NEW + """
SELECT provincia, municipio, sexo, coalesce(total_old, '0') AS total_2024, coalesce(total_new, '0') AS total_2025
FROM a WHERE coalesce(total_old, '0') <> coalesce(total_new, '0')
"""

ATTACH_PARTS_SQL = """
WITH n AS (SELECT * FROM padron_rows WHERE source_file = 'poblacion2025.csv')
SELECT t.provincia, t.municipio, t.total AS total_ambos, h.total AS hombres, m.total AS mujeres
FROM (SELECT * FROM n WHERE sexo = 'Ambos sexos') t
LEFT JOIN (SELECT * FROM n WHERE sexo = 'Hombres') h ON h.provincia = t.provincia AND h.municipio = t.municipio
LEFT JOIN (SELECT * FROM n WHERE sexo = 'Mujeres') m ON m.provincia = t.provincia AND m.municipio = t.municipio
"""

RECONCILE_TOTALS_SQL = f"""
WITH n AS (SELECT provincia, municipio, sexo, {_DECIMAL.format(c='total')} AS v
           FROM padron_rows WHERE source_file = 'poblacion2025.csv'),
r AS (SELECT t.provincia, t.municipio, t.v AS Total_Ambos_Sexos, h.v AS Hombres, m.v AS Mujeres,
             h.v + m.v AS Ambos_sexos
      FROM (SELECT * FROM n WHERE sexo = 'Ambos sexos') t
      LEFT JOIN (SELECT * FROM n WHERE sexo = 'Hombres') h ON h.provincia = t.provincia AND h.municipio = t.municipio
      LEFT JOIN (SELECT * FROM n WHERE sexo = 'Mujeres') m ON m.provincia = t.provincia AND m.municipio = t.municipio)
SELECT * FROM r WHERE Ambos_sexos <> Total_Ambos_Sexos
"""

CHECK_SUMMARY_SQL = (
    "WITH rec AS (" + RECONCILE_TOTALS_SQL + """)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY provincia ASC NULLS FIRST, municipio ASC NULLS FIRST,
           Total_Ambos_Sexos ASC NULLS FIRST, Hombres ASC NULLS FIRST, Mujeres ASC NULLS FIRST) AS INTEGER) AS position,
         *, count(*) OVER () AS check_rows
  FROM rec) WHERE position <= 20
"""
)

LATEST_PER_KEY_SQL = """
SELECT provincia, municipio, sexo, total, source_file FROM (
  SELECT r.*, row_number() OVER (PARTITION BY provincia, municipio, sexo
         ORDER BY f.received_at DESC NULLS LAST, r.total DESC NULLS LAST, r.source_file DESC NULLS LAST) AS rn
  FROM padron_rows r LEFT JOIN padron_files f ON f.file_name = r.source_file) WHERE rn = 1
"""

BATCH_ROW_COUNTS_SQL = r"""
SELECT regexp_replace(f.file_name, '\.[^./]*$', '') AS file_id, f.period, f.received_at,
       coalesce(c.n, 0) AS rows, string_split(f.header, ';') AS columns
FROM padron_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM padron_rows GROUP BY source_file) c
  ON c.source_file = f.file_name
"""

REQUIRE_COLUMNS_SQL = """
SELECT file_name,
       list_sort(list_filter(['provincia', 'municipio', 'sexo', 'total'], lambda x: NOT list_contains(string_split(header, ';'), x))) AS missing,
       list_sort(list_distinct(list_filter(string_split(header, ';'), lambda x: NOT list_contains(['provincia', 'municipio', 'sexo', 'total'], x)))) AS extra,
       string_split(header, ';') = ['provincia', 'municipio', 'sexo', 'total'] AS same_order,
       len(list_filter(['provincia', 'municipio', 'sexo', 'total'], lambda x: NOT list_contains(string_split(header, ';'), x))) = 0 AS ok
FROM padron_files
"""

PER_BATCH_WINDOWS_SQL = r"""
SELECT regexp_replace(source_file, '\.[^./]*$', '') AS file_id, provincia, municipio, sexo, total,
       count(*) OVER (PARTITION BY source_file) AS batch_rows,
       count(*) OVER (PARTITION BY source_file, municipio) AS muni_rows
FROM padron_rows
"""

DUPLICATE_KEYS_SQL = """
SELECT source_file, provincia, municipio, sexo, count(*) AS rows,
       count(DISTINCT total) + max(CASE WHEN total IS NULL THEN 1 ELSE 0 END) AS totals,
       CASE WHEN count(DISTINCT total) + max(CASE WHEN total IS NULL THEN 1 ELSE 0 END) = 1
            THEN 'repeat' ELSE 'conflict' END AS kind
FROM padron_rows WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL
GROUP BY source_file, provincia, municipio, sexo HAVING count(*) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (SELECT source_file, provincia, municipio, sexo, total, count(*) AS n FROM padron_rows
           GROUP BY ALL),
sig AS (SELECT source_file, list_sort(list(struct_pack(p := provincia, m := municipio, s := sexo, t := total, n := n))) AS content,
               sum(n) AS rows FROM c GROUP BY source_file),
f AS (SELECT sig.*, pf.received_at FROM sig LEFT JOIN padron_files pf ON pf.file_name = sig.source_file),
ranked AS (SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY received_at, source_file) AS original FROM f)
SELECT source_file AS file_name, original, rows FROM ranked WHERE source_file <> original
"""

TARGET_VS_LATEST_SQL = """
WITH o AS (SELECT DISTINCT provincia, municipio, sexo, total FROM padron_tabla
           WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL),
n AS (SELECT DISTINCT provincia, municipio, sexo, total FROM padron_rows
      WHERE source_file = 'poblacion2025.csv' AND provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL),
ok AS (SELECT DISTINCT provincia, municipio, sexo FROM o),
nk AS (SELECT DISTINCT provincia, municipio, sexo FROM n),
diffk AS (SELECT provincia, municipio, sexo FROM (SELECT * FROM o EXCEPT SELECT * FROM n)
          UNION SELECT provincia, municipio, sexo FROM (SELECT * FROM n EXCEPT SELECT * FROM o))
SELECT d.provincia, d.municipio, d.sexo,
       CASE WHEN ok.provincia IS NULL THEN 'new' WHEN nk.provincia IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM diffk d
LEFT JOIN ok ON ok.provincia = d.provincia AND ok.municipio = d.municipio AND ok.sexo = d.sexo
LEFT JOIN nk ON nk.provincia = d.provincia AND nk.municipio = d.municipio AND nk.sexo = d.sexo
"""


def delivery_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each file arrived after its period, and whether it came out of period order."""
    return quality.delivery_lateness(_rows(spark, data_dir), load(spark, data_dir, "padron_files"))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality names spelled several ways within one period's deliveries."""
    rows = _rows(spark, data_dir)
    m = manifest(load(spark, data_dir, "padron_files")).select(F.col("file_name").alias("source_file"), "period")
    raw = F.when(F.instr("municipio", " ") > 0, F.expr("substr(municipio, instr(municipio, ' ') + 1)"))
    named = rows.join(m, "source_file", "left").select(
        "period",
        code_prefix("municipio").alias("cod_ine"),
        raw.alias("raw_name"),
        name_after_code("municipio").alias("nombre"),
    ).where(is_nine_digit_code("cod_ine") & F.col("raw_name").isNotNull())
    return quality.name_spelling_variants(named)


DELIVERY_LATENESS_SQL = """
SELECT f.file_name, CAST(f.period AS INTEGER) AS period, f.revision, f.received_at, coalesce(c.n, 0) AS rows,
       date_diff('day', make_date(CAST(f.period AS INTEGER), 12, 31), CAST(timezone('UTC', f.received_at) AS DATE)) AS days_after_period,
       coalesce((SELECT min(g.received_at) FROM padron_files g WHERE CAST(g.period AS INTEGER) > CAST(f.period AS INTEGER)) < f.received_at, false)
         AS after_later_period
FROM padron_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM padron_rows GROUP BY source_file) c
  ON c.source_file = f.file_name
"""

NAME_SPELLING_VARIANTS_SQL = r"""
WITH n AS (
  SELECT CAST(f.period AS INTEGER) AS period, split_part(r.municipio, ' ', 1) AS cod_ine,
         substr(r.municipio, strpos(r.municipio, ' ') + 1) AS raw_name,
         NULLIF(nfc_normalize(regexp_replace(trim(substr(r.municipio, strpos(r.municipio, ' ') + 1)), ' {2,}', ' ', 'g')), '') AS nombre
  FROM padron_rows r LEFT JOIN padron_files f ON f.file_name = r.source_file
  WHERE strpos(r.municipio, ' ') > 0 AND regexp_full_match(split_part(r.municipio, ' ', 1), '[0-9]{9}'))
SELECT period, cod_ine, count(DISTINCT raw_name) AS raw_spellings, count(DISTINCT nombre) AS normalised_names,
       list_sort(list(DISTINCT raw_name)) AS spellings
FROM n GROUP BY period, cod_ine HAVING count(DISTINCT raw_name) > 1
"""

CENSUS_CHECK_SUITE_SQL = f"""
WITH h AS (SELECT string_split(header, ';') AS c FROM padron_files WHERE file_name = '{NEW_FILE}'),
r AS (
  SELECT 'columns' AS "check", 4 - coalesce((SELECT len(list_intersect(c, ['provincia', 'municipio', 'sexo', 'total'])) FROM h), 0) AS rows, 0 AS wanted
  UNION ALL SELECT 'changes', (SELECT count(*) FROM ({SNAPSHOT_DIFF_SQL})), 1
  UNION ALL SELECT 'quality', (SELECT count(*) FROM ({RECONCILE_TOTALS_SQL})), 0)
SELECT "check", rows, CASE wanted WHEN 0 THEN rows = 0 ELSE rows > 0 END AS passed FROM r
"""
