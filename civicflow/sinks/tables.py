"""Parquet tables addressed by path: create, append, overwrite, upsert and compaction.

A table is a folder of Parquet files. Every rewrite is staged: the new contents are written
to a sibling staging folder first and then swapped in by renaming folders, so a failure at
any point before the swap leaves the table as it was, and a plan may read the table it
replaces. A swap that is interrupted is completed when the table is next opened. The replaced contents are not deleted; they are moved to
``<parent>/_replaced/<name>-<time>`` for the operator to drop when no reader needs them.
This assumes one writer per table and is not atomic for concurrent readers.

Upserts never rewrite the table once per batch: all batches are folded into one
deduplicated source and merged with a single full outer join, then written once.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicflow.operators.joins import join_never_null
from civicflow.operators.transforms import latest_per_key, row_version
from civicflow.sinks import paths

log = logging.getLogger(__name__)

# Compaction runs after a merge into an existing table stored in more than this many files.
COMPACTION_FILE_THRESHOLD = 500
# Folder of a table that holds its columns once some were added to it; the latest entry counts.
DECLARED_COLUMNS = "_columns"
# Target size of a data file written by compaction.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Rows of a data file written by compaction: a task sorts them in memory, however well they compress.
TARGET_FILE_ROWS = 2_000_000
# Order-preserving buckets per key column used to build the Z-order value (8 bits each).
ZORDER_BUCKETS = 256


class SchemaMismatch(ValueError):
    """Raised when rows do not have the table's column names and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds a committed write; completes an interrupted one."""
    paths.finish_swap(spark, path)
    return paths.exists(spark, f"{path}/_SUCCESS") or bool(paths.data_files(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows; in files older than a column that was added later, it is NULL."""
    declared = list(paths.read_texts(spark, f"{path}/{DECLARED_COLUMNS}").values())
    reader = spark.read.schema(StructType.fromJson(json.loads(declared[-1]))) if declared else spark.read
    return reader.parquet(path)


def open_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's rows, or None when it does not exist. Never creates anything."""
    return read_table(spark, path) if table_exists(spark, path) else None


def _types(df: DataFrame) -> dict[str, str]:
    # Type names leave out which parts may be NULL: stored columns always may.
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def check_schema(df: DataFrame, table: DataFrame) -> DataFrame:
    """Return ``df`` in the table's column order, or raise when names or types differ."""
    want, have = _types(table), _types(df)
    if set(want) != set(have):
        raise SchemaMismatch(
            f"columns differ: missing {sorted(set(want) - set(have))}, extra {sorted(set(have) - set(want))}"
        )
    bad = [n for n in want if want[n] != have[n]]
    if bad:
        raise SchemaMismatch(f"types differ for {bad}")
    return df.select(*table.columns)


def write_staged(df: DataFrame, path: str, repartition: Column | None = None, files: int | None = None) -> None:
    """Replace the table at ``path`` with ``df`` through a staging folder."""
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_staging/{name}-{paths.stamp()}"
    try:
        df.write.mode("errorifexists").parquet(staged)
    except Exception:
        paths.remove_own(spark, staged)
        raise
    paths.swap_in(spark, staged, path)


def extend_columns(df: DataFrame, table: DataFrame, path: str) -> DataFrame:
    """Add the columns that only ``df`` has to the table at ``path``; returns ``df`` with all columns.

    Columns match by name. One with another type than stored, or a name that differs from a stored
    one only in case, is rejected before anything changes. Only the list of columns is written: no
    stored file is touched.
    """
    want, have = _types(table), _types(df)
    bad = [n for n in have if n in want and want[n] != have[n]]
    if bad:
        raise SchemaMismatch(f"types differ for {bad}: stored {[want[n] for n in bad]}, given {[have[n] for n in bad]}")
    new = [f for f in df.schema.fields if f.name not in want]
    known = {n.lower() for n in want}
    if any(f.name.lower() in known for f in new):
        raise SchemaMismatch(f"names differ only in case from stored columns: {[f.name for f in new if f.name.lower() in known]}")
    columns = StructType([*table.schema.fields, *[StructField(f.name, f.dataType) for f in new]])
    if new:
        paths.write_text(df.sparkSession, f"{path}/{DECLARED_COLUMNS}/{paths.stamp()}.json", columns.json())
    return df.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in columns.fields])


def append(df: DataFrame, path: str, extend: bool = False) -> None:
    """Append rows, creating the table when absent. A differing schema is rejected first.

    With ``extend``, columns may be missing on either side (see :func:`extend_columns`); they are
    NULL in the rows that lack them. If the append then fails, added columns stay, without values.
    """
    spark = df.sparkSession
    current = open_table(spark, path)
    if current is None:
        df.write.mode("errorifexists").parquet(path)
        return
    df = extend_columns(df, current, path) if extend else check_schema(df, current)
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace all rows (staged), creating the table when absent. A differing schema is rejected first."""
    spark = df.sparkSession
    current = open_table(spark, path)
    if current is not None:
        df = check_schema(df, current)
    write_staged(df, path)


def overwrite_together(frames: Mapping[str, DataFrame]) -> None:
    """Replace several tables of one parent folder as one: after a failure or a stop, all or none are new."""
    parent = {path.rstrip("/").rsplit("/", 1)[0] for path in frames}
    if len(parent) != 1:
        raise ValueError(f"tables replaced together need one parent folder, not {sorted(parent)}")
    (parent,), spark = parent, next(iter(frames.values())).sparkSession
    staged = f"{parent}/_staging/together-{paths.stamp()}"
    try:
        for path, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{staged}/{path.rstrip('/').rsplit('/', 1)[-1]}")
    except Exception:
        paths.remove_own(spark, staged)
        raise
    paths.swap_in_together(spark, staged, parent)


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert result of a deduplicated ``source`` into ``target`` (pure DataFrame function).

    Every target row whose key equals a source key is replaced whole by the source row (so
    repeated target keys become identical copies), source rows matching nothing are
    inserted, and other target rows stay. Keys compare with ``=``: a key with a NULL part
    never matches, so such source rows are always inserted. One full outer join does it, with
    NULL-part keys spread over the shuffle rather than hashed to one partition.
    """
    keys = list(keys)
    cols = target.columns
    s = source.select(*keys, *[F.col(c).alias(f"__s_{c}") for c in cols if c not in keys], F.lit(True).alias("__s"))
    j = join_never_null(target, s, keys, "full_outer")
    return j.select(*[
        F.col(c) if c in keys else F.when(F.col("__s"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c)
        for c in cols
    ])


def dedupe_batches(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], batch: str | None = None) -> DataFrame:
    """One row per key, the greatest by ``order_by``; with ``batch``, keys with a NULL part
    are deduplicated within their own batch, as sequential merges would insert each."""
    keys = list(keys)
    if batch is None:
        return latest_per_key(df, keys, order_by)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    tagged = df.withColumn("__null_batch", F.when(~complete, F.col(batch)))
    return latest_per_key(tagged, [*keys, "__null_batch"], order_by).drop("__null_batch")


def upsert(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (),
    batch: str | None = None,
    compact: bool = True,
) -> None:
    """Merge ``source`` into the table at ``path`` on ``keys`` and write it once, staged.

    The source is deduplicated first: one row per key, the greatest by ``order_by``, or by its
    column ``_metadata`` if none is named (then by the other columns, so results repeat). With ``batch`` naming a batch-id column, ordering
    by it first makes one merge equal to merging the batches one after another in id order.
    A missing table is created from the deduplicated source. After a merge into an existing
    table, the table is compacted when it has more than 500 files.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not keys:
        raise ValueError("an upsert needs a key")
    order = ([batch] if batch else []) + row_version(source, order_by)
    merge_deduplicated(dedupe_batches(source, keys, order, batch), path, keys, compact)


def merge_deduplicated(src: DataFrame, path: str, keys: Sequence[str], compact: bool = True) -> None:
    """Merge an already deduplicated source into the table (see :func:`merge_rows`), staged.

    A missing table is created from the source. After a merge into an existing table it is
    compacted when it holds more than 500 files.
    """
    spark = src.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    current = open_table(spark, path)
    if current is None:
        write_staged(src, path)
        return
    src = check_schema(src, current)
    if src.isEmpty():
        log.info("%s: nothing to merge, files left as they are", path)
    else:
        write_staged(merge_rows(current, src, keys), path)
    if compact:
        compact_if_needed(spark, path, keys)


def _bucket(col: Column, bounds: list) -> Column:
    """Index of the sample interval holding the value: a balanced tree of comparisons."""

    def build(lo: int, hi: int) -> Column:
        if hi - lo <= 1:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col < F.lit(bounds[mid - 1]), build(lo, mid)).otherwise(build(mid, hi))

    return F.coalesce(build(0, len(bounds) + 1), F.lit(0))


def zorder_value(df: DataFrame, keys: Sequence[str], buckets: int = ZORDER_BUCKETS, sample_rows: int = 100_000) -> Column:
    """Z-order (Morton) value of the key columns.

    Each column is mapped to an order-preserving bucket from boundaries taken from a
    bounded sample (at most ``buckets - 1`` values reach the driver), then the bucket bits
    of all columns are interleaved.
    """
    total = max(1, df.count())
    frac = min(1.0, sample_rows / total)
    bits = max(1, (buckets - 1).bit_length())
    z = F.lit(0).cast("long")
    for j, k in enumerate(keys):
        vals = [r[0] for r in df.select(k).sample(fraction=frac, seed=17).where(F.col(k).isNotNull()).distinct().orderBy(k).collect()]
        if len(vals) >= buckets:
            step = len(vals) / buckets
            vals = [vals[int(i * step)] for i in range(1, buckets)]
        b = _bucket(F.col(k), vals)
        for i in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.getbit(b, F.lit(i)).cast("long"), i * len(keys) + j))
    return z


def compact(spark: SparkSession, path: str, keys: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the table into fewer files clustered on the keys by Z-order; rows unchanged.

    Files are kept to a size and a number of rows, the latter only while they stay few enough not to
    be compacted again. Rows of one Z-order value are sorted by their keys, so that they compress well.
    """
    files = paths.data_files(spark, path)
    size = sum(s for _, s in files)
    df = read_table(spark, path)
    by_rows = min(-(-df.count() // TARGET_FILE_ROWS), COMPACTION_FILE_THRESHOLD // 2)
    n = max(1, -(-size // target_file_bytes), by_rows)
    z = zorder_value(df, keys)
    clustered = df.withColumn("__z", z).repartitionByRange(n, "__z", *keys).sortWithinPartitions("__z", *keys).drop("__z")
    write_staged(clustered, path)


def compact_if_needed(spark: SparkSession, path: str, keys: Sequence[str], threshold: int = COMPACTION_FILE_THRESHOLD) -> bool:
    """Compact when the table holds more than ``threshold`` data files; True if it ran."""
    n = len(paths.data_files(spark, path))
    if n <= threshold:
        log.info("%s: %d files, compaction skipped", path, n)
        return False
    log.info("%s: %d files, compacting", path, n)
    compact(spark, path, keys)
    return True


def describe(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Whether each named table exists under ``root`` and how many rows it holds (0 if absent)."""
    rows = []
    for name in names:
        t = open_table(spark, table_path(root, name))
        rows.append((name, t is not None, t.count() if t is not None else 0))
    return spark.createDataFrame(rows, "table_name string, present boolean, rows bigint")
