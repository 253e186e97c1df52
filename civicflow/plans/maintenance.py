"""Upkeep of stored tables: repair, rebuilding from the history, checked publication, withdrawal of files.

Where two tables must agree, both are replaced by one commit (:func:`civicflow.sinks.tables.overwrite_together`),
so neither a failure nor a stop leaves a row in none of them, or a reader with half of a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.parsing import MEN_LABEL, TOTAL_LABEL, WOMEN_LABEL, code_prefix
from civicflow.operators import census
from civicflow.operators.loads import KEYS, ROW, VERSION, greatest_per_file, keep_newest_versions, versioned_rows
from civicflow.operators.transforms import latest_per_key
from civicflow.plans.delivery import load_drops_incrementally
from civicflow.session import broadcast_if_small, fresh_dir
from civicflow.sinks import tables
from civicflow.sources.catalog import load
from civicflow.sources.files import read_periods


def repair_table(spark: SparkSession, table: str, archive: str, register: DataFrame) -> None:
    """Leave one row per key in the table, and move rows of dissolved municipalities to the archive.

    Of the rows with one key, NULL equal to NULL, that with the latest load date stays, then the
    greatest total. The archive keeps one row per key by the same rule. Repairing again changes
    nothing. Both tables must lie in one folder.
    """
    stored, archived = tables.read_table(spark, table), tables.open_table(spark, archive)
    rows = latest_per_key(stored, KEYS, ["load_date", "total"])
    gone = register.where("baja IS NOT NULL").select(F.col("cod_ine").alias("gone"))
    dissolved = F.col("gone") == code_prefix("municipio")
    leaving = rows.join(gone, dissolved, "left_semi")
    if archived is not None:
        leaving = latest_per_key(archived.unionByName(leaving), KEYS, ["load_date", "total"])
    tables.overwrite_together({table: rows.join(gone, dissolved, "left_anti"), archive: leaving})


def rebuild_from_history(spark: SparkSession, history: str, fmt: str, schema: str, table: str, batch: str = "file_id", load_column: str = "load_date") -> None:
    """Restore a keyed table from its history: per key the row of the greatest batch, from its latest load.

    The history's rows carry their batch id themselves; rows with a NULL in their key stay out.
    """
    stored = read_periods(spark, history, [], fmt, schema=schema)
    rows = stored.df.drop(stored.batch).dropna(subset=KEYS)
    tables.overwrite(latest_per_key(rows, KEYS, [batch, load_column]), table)


def publish_checked(rows: DataFrame, files: DataFrame, published: str, held_back: str) -> None:
    """Publish the latest counts that passed their check, and keep those that failed in a table of their own.

    In each file a municipality passes if its total, men and women have one value each and the total
    is the sum of the others. A later file in which it fails replaces nothing.
    """
    valid = census.valid_rows(census.standardized(rows, files).drop("nombre")).where("received_at IS NOT NULL")

    def one(label: str, name: str) -> list:
        mine = F.when(F.col("sexo") == label, F.col("persons"))
        return [F.min(mine).alias(name), F.max(mine).alias(f"{name}_max")]

    sides = one(TOTAL_LABEL, "population") + one(MEN_LABEL, "hombres") + one(WOMEN_LABEL, "mujeres")
    checked = valid.groupBy("period", "cod_ine", "source_file", "received_at").agg(*sides)
    single = " AND ".join(f"{n} = {n}_max" for n in ("population", "hombres", "mujeres"))
    checked = checked.withColumn("passed", F.coalesce(F.expr(f"{single} AND population = hombres + mujeres"), F.lit(False)))
    counts = ["population", "hombres", "mujeres", "source_file"]
    best = checked.where("passed").groupBy("period", "cod_ine").agg(F.max(F.struct("received_at", "source_file", *counts[:3])).alias("best"))
    failed = checked.where("NOT passed").select("source_file", "period", "cod_ine")
    held = valid.join(failed, ["source_file", "period", "cod_ine"], "left_semi").select("source_file", "period", "cod_ine", "sexo", "persons")
    tables.overwrite_together({published: best.select("period", "cod_ine", *[f"best.{c}" for c in counts]), held_back: held})


def publish_checked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest total, men and women of each municipality and period that agree with each other."""
    root = fresh_dir(spark, "published")
    publish_checked(load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files"), f"{root}/counts", f"{root}/held_back")
    return tables.read_table(spark, f"{root}/counts")


def withdraw_file(rows: DataFrame, files: DataFrame, table: str, ledger: str, name: str) -> DataFrame:
    """Take a loaded file back out of the keyed table; returns the keys it had and what they have now.

    Each key gets the row of the greatest version among the other files in the ledger that are not
    withdrawn, or goes. The ledger keeps the file, marked, so it is never loaded again; table and
    ledger change in one commit. Withdrawing the file again changes nothing.
    """
    spark = rows.sparkSession
    entries, stored = tables.read_table(spark, ledger), tables.read_table(spark, table)
    if "withdrawn" not in entries.columns:
        entries = entries.withColumn("withdrawn", F.lit(False))
    entries = entries.withColumn("withdrawn", F.coalesce("withdrawn", F.lit(False)) | (F.col("file_name") == name))
    lost = stored.where(F.col("source_file") == name).select(*KEYS, F.col("total").alias("removed_total")).checkpoint()
    left = rows.join(broadcast_if_small(entries.where("NOT withdrawn")), F.col("source_file") == F.col("file_name"), "left_semi")
    others = greatest_per_file(versioned_rows(left, files).join(lost, KEYS, "left_semi"))
    restored = keep_newest_versions(others).checkpoint()
    tables.overwrite_together({
        table: stored.where(F.col("source_file") != name).select(*ROW, *VERSION).unionByName(restored.select(*ROW, *VERSION)),
        ledger: entries,
    })
    now = restored.select(*KEYS, F.col("total").alias("restored_total"), F.col("source_file").alias("restored_from"))
    return lost.join(now, KEYS, "left")


def withdraw_delivery(spark: SparkSession, data_dir: str, name: str = "poblacion2025.csv") -> DataFrame:
    """What the keyed table of all deliveries loses and gets back when one file is withdrawn."""
    root = fresh_dir(spark, "withdrawal")
    rows, files = load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files")
    load_drops_incrementally(rows, files, f"{root}/table", f"{root}/ledger")
    return withdraw_file(rows, files, f"{root}/table", f"{root}/ledger", name)


# --- The same results as SQL statements (DuckDB dialect, tables registered as views) -----

PUBLISH_CHECKED_SQL = r"""
WITH v AS (
  SELECT r.source_file, CAST(f.period AS INTEGER) AS period, f.received_at, split_part(r.municipio, ' ', 1) AS cod_ine, lower(trim(r.sexo)) AS sexo,
         CASE WHEN regexp_full_match(trim(r.total), '[0-9]+') THEN TRY_CAST(trim(r.total) AS BIGINT)
              WHEN regexp_full_match(trim(r.total), '[0-9]{1,3}(\.[0-9]{3})+') THEN TRY_CAST(replace(trim(r.total), '.', '') AS BIGINT) END AS persons
  FROM padron_rows r JOIN padron_files f ON f.file_name = r.source_file),
s AS (
  SELECT period, cod_ine, source_file, received_at,
         list(DISTINCT persons) FILTER (sexo = 'ambos sexos') AS a, list(DISTINCT persons) FILTER (sexo = 'hombres') AS h,
         list(DISTINCT persons) FILTER (sexo = 'mujeres') AS m
  FROM v WHERE regexp_full_match(cod_ine, '[0-9]{9}') AND persons IS NOT NULL GROUP BY ALL)
SELECT period, cod_ine, a[1] AS population, h[1] AS hombres, m[1] AS mujeres, source_file FROM s
WHERE len(a) = 1 AND len(h) = 1 AND len(m) = 1 AND a[1] = h[1] + m[1]
QUALIFY row_number() OVER (PARTITION BY period, cod_ine ORDER BY received_at DESC, source_file DESC) = 1
"""

_VERSIONS = """
WITH v AS (
  SELECT provincia, municipio, sexo, source_file, CAST(any_value(f.period) AS INTEGER) AS period, any_value(f.received_at) AS received_at, max(total) AS total
  FROM padron_rows r JOIN padron_files f ON f.file_name = r.source_file
  WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL GROUP BY provincia, municipio, sexo, source_file)
"""

WITHDRAW_DELIVERY_SQL = _VERSIONS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY period DESC, received_at DESC, source_file DESC) AS place FROM v)
SELECT a.provincia, a.municipio, a.sexo, a.total AS removed_total, b.total AS restored_total, b.source_file AS restored_from
FROM ranked a LEFT JOIN ranked b ON b.place = 2 AND a.provincia = b.provincia AND a.municipio = b.municipio AND a.sexo = b.sexo
WHERE a.place = 1 AND a.source_file = 'poblacion2025.csv'
"""

TABLE_CHANGE_FEED_SQL = _VERSIONS + """,
met AS (
  SELECT v.*, arg_max(struct_pack(total), row(period, received_at, source_file)) OVER w AS old,
         max(row(period, received_at, source_file)) OVER w AS version
  FROM v WINDOW w AS (PARTITION BY provincia, municipio, sexo ORDER BY received_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT source_file, provincia, municipio, sexo, CASE WHEN version IS NULL THEN 'insert' ELSE 'update' END AS change,
       old.total AS old_total, total AS new_total
FROM met WHERE version IS NULL OR (row(period, received_at, source_file) > version AND total IS DISTINCT FROM old.total)
"""
