"""File outputs of a dataset: latest snapshot, history, partition overwrite, write-if-absent,
single-file and per-batch folders.

A dataset is one DataFrame whose rows carry their batch id in ``file_id``, plus the ordered
list of batch ids (string order). Each mode gives the same final files as writing the batches
one after another in id order, but most modes need a single write job:

* ``overwrite`` without partitions writes only the last batch (taken from the id list, so an
  empty last batch still empties the folder);
* ``overwrite`` with partitions keeps, per partition value, the rows of the last batch that
  contains it, and replaces only those partitions (dynamic partition overwrite);
* ``append`` writes all batches at once;
* ``ignore`` writes the first batch if the folder is new; ``error`` fails on an existing
  folder, and on a request that would write several batches, before writing anything.

Text formats repeat their column names and values in every row, so they are written with gzip
unless the options name another compression (``none`` for plain files).
"""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import files_open_at_once
from civicflow.sinks import paths

BATCH = "file_id"
MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
TEXT_FORMATS = ("csv", "json", "text", "xml")
#: One task reads a whole gzip file, so rows go on in a further file from here on.
ROWS_PER_TEXT_FILE = 5_000_000
_FILE_ID = re.compile(r"\{\{\s*file_id\s*\}\}")


class OutputExists(FileExistsError):
    """Raised in ``error`` mode when the target folder already exists."""


def render_batch_path(template: str, file_id: str) -> str:
    """Put a batch id into a path template (``{{file_id}}``, spacing optional)."""
    return _FILE_ID.sub(file_id, template)


def is_per_batch(template: str) -> bool:
    return _FILE_ID.search(template) is not None


def folder_of_batches(template: str) -> str:
    """The folder that holds the batch folders of a template. Readers may take all that lies in it,
    so unfinished and replaced folders are kept beside it."""
    return template.split("{{")[0].rsplit("/", 1)[0]


def _save(df: DataFrame, path: str, fmt: str, mode: str, partition_by: Sequence[str], options: Mapping[str, str] | None,
          single_file: bool = False) -> None:
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    text = fmt.lower() in TEXT_FORMATS
    given = {k.lower() for k in options or {}}
    if text and not given & {"compression", "codec"}:
        w = w.option("compression", "gzip")
        if not single_file:
            w = w.option("maxRecordsPerFile", ROWS_PER_TEXT_FILE)
    with files_open_at_once(df.sparkSession) if text else nullcontext():
        w.options(**(options or {})).save(path)


def write_files(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str,
    batch_ids: Sequence[str],
    partition_by: Sequence[str] | str | None = None,
    single_file: bool = False,
    keep_file_id: bool = False,
    options: Mapping[str, str] | None = None,
    batch: str = BATCH,
) -> None:
    """Write a dataset to files with the semantics of writing its batches in id order.

    ``batch`` names the column with the batch ids, which is left out unless ``keep_file_id``.
    """
    spark = df.sparkSession
    mode = mode.lower()
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    ids = sorted(batch_ids)
    if is_per_batch(path):
        return write_per_batch(df, path, fmt, mode, ids, parts, options, batch)
    out_cols = [c for c in df.columns if keep_file_id or c != batch]
    if not ids:
        return None
    if mode in ("error", "errorifexists"):
        if paths.exists(spark, path):
            raise OutputExists(path)
        if len(ids) > 1:
            raise OutputExists(f"{path}: error mode cannot take {len(ids)} batches")
    if mode == "ignore":
        if paths.exists(spark, path):
            return None
        df = df.where(F.col(batch) == ids[0])
    if mode == "overwrite" and not parts:
        df = df.where(F.col(batch) == ids[-1])
    if mode == "overwrite" and parts:
        # One row per partition value; adaptive execution broadcasts it when it is small.
        last = df.groupBy(*parts).agg(F.max(batch).alias("__last"))
        cond = [df[c].eqNullSafe(last[c]) for c in parts]
        df = df.join(last, cond).where(df[batch] == last["__last"]).select(df["*"])
        options = {**(options or {}), "partitionOverwriteMode": "dynamic"}
    if single_file and mode == "append" and len(ids) > 1:
        return _append_one_file_per_batch(df, path, fmt, parts, out_cols, options, batch)
    if single_file:
        df = df.repartition(*parts) if parts else df.repartition(1)
    write_mode = "errorifexists" if mode in ("error", "errorifexists") else mode
    _save(df.select(*out_cols), path, fmt, write_mode, parts, options, single_file)
    return None


def _append_one_file_per_batch(df: DataFrame, path: str, fmt: str, parts: list[str], out_cols: list[str],
                               options: Mapping[str, str] | None, batch_column: str) -> None:
    """Append so each batch puts exactly one data file in each partition folder it touches.

    One job: rows are hash-partitioned on (partition values, batch id), so every such
    combination is written by exactly one task into its own staging folder; the files are
    then moved into the partition folders of ``path`` under names that keep them apart.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{paths.stamp()}"
    data = df.select(*out_cols, F.col(batch_column).alias("civicflow_batch"))
    together = [*parts, "civicflow_batch"]
    _save(data.repartition(*together), staging, fmt, "errorifexists", together, options, single_file=True)
    for f, _ in paths.data_files(spark, staging):
        rel = f.split(staging.rsplit("/", 1)[-1], 1)[-1].lstrip("/")
        folders, file_name = rel.rsplit("/", 1)
        dirs = folders.split("/")
        batch = urllib.parse.unquote(dirs[-1].split("=", 1)[-1])
        target_dir = "/".join([path.rstrip("/"), *dirs[:-1]])
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", batch)
        paths.rename(spark, f, f"{target_dir}/{safe}-{paths.stamp()}-{file_name}")
    paths.remove_own(spark, staging)
    return None


def write_per_batch(
    df: DataFrame,
    template: str,
    fmt: str,
    mode: str,
    batch_ids: Sequence[str],
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    batch: str = BATCH,
) -> None:
    """Send each batch to the folder named by putting its id into ``template``.

    One job writes all batches partitioned by batch id into a staging folder; each batch
    folder is then moved to its rendered path, which is a metadata operation on HDFS. A folder
    that is overwritten moves to ``_replaced`` beside the one that holds all batches.
    """
    spark = df.sparkSession
    targets = {bid: render_batch_path(template, bid) for bid in batch_ids}
    existing = {b: p for b, p in targets.items() if paths.exists(spark, p)}
    if mode in ("error", "errorifexists") and existing:
        raise OutputExists(", ".join(existing.values()))
    todo = [b for b in batch_ids if not (mode == "ignore" and b in existing)]
    parent, name = folder_of_batches(template).rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{paths.stamp()}"
    sel = df.where(F.col(batch).isin(todo))
    _save(sel, staging, fmt, "errorifexists", [batch, *partition_by], options)
    written = {}
    for d in paths.list_dirs(spark, staging):
        name = d.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(f"{batch}="):
            written[urllib.parse.unquote(name[len(batch) + 1:])] = d
    for bid in todo:
        src = written.get(bid)
        if mode == "overwrite" and bid in existing:
            if src is None:  # a batch without rows leaves an empty folder
                src = f"{staging}/{len(written)}-empty"
                paths.make_dir(spark, src)
            paths.rename(spark, targets[bid], f"{parent}/_replaced/{name}-{paths.stamp()}")
            paths.rename(spark, src, targets[bid])
            continue
        if src is None:
            continue
        if mode == "append" and bid in existing:
            for f, _ in paths.data_files(spark, src):
                paths.rename(spark, f, f"{targets[bid]}/{bid[:8]}-{paths.stamp()}-{f.rsplit('/', 1)[-1]}")
        else:
            paths.rename(spark, src, targets[bid])
    paths.remove_own(spark, staging)
    return None


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                       options: Mapping[str, str] | None = None, emptied: Sequence[str] = ()) -> list[str]:
    """Replace only the partition folders ``df`` holds (plus ``emptied`` ones), staged.

    The new partitions are written to a staging folder first; each is then swapped in for
    the current folder, which is moved to ``<parent>/_replaced``. A failure while writing
    leaves every partition as it was. ``emptied`` names partition folders (relative, e.g.
    ``load_date=2026-01-15``) that lose all their rows and are moved aside. Returns the
    relative folder names replaced.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_staging/{name}-{paths.stamp()}"
    try:
        _save(df, staged, fmt, "errorifexists", list(partition_by), options)
    except Exception:
        paths.remove_own(spark, staged)
        raise
    for part in emptied:
        if not paths.exists(spark, f"{staged}/{part}"):
            paths.make_dir(spark, f"{staged}/{part}")
    return paths.swap_in(spark, staged, path, by_partition=True)


def drop_superseded_loads(spark, path: str, fmt: str, schema, batch: str = BATCH, load_col: str = "load_date") -> list[str]:
    """Keep, for each batch id, only the rows of its latest load in a history partitioned by
    load; only the load partitions that hold superseded rows are rewritten (staged).

    One pass finds the distinct (batch, load) pairs, a list bounded by batches times loads;
    the rewrite then reads only the affected load partitions. An earlier rewrite that was stopped
    is completed first.
    """
    paths.finish_swap(spark, path)
    hist = spark.read.format(fmt).schema(schema).load(path)
    found = [(r[0], r[1]) for r in hist.select(batch, load_col).distinct().collect()]
    pairs = [(b, load) for b, load in found if b is not None]
    unnamed = {load for b, load in found if b is None}
    latest: dict = {}
    for b, load in pairs:
        if load is not None and (b not in latest or load > latest[b]):
            latest[b] = load
    stale = sorted({load for b, load in pairs if load is not None and load < latest[b]})
    if not stale:
        return []
    keep_in = {load: sorted({b for b, lv in pairs if lv == load and latest[b] == load}, key=str) for load in stale}
    cond = F.lit(False)
    for load, ids in keep_in.items():
        # Rows without a batch id belong to no later load, so they stay.
        cond = cond | ((F.col(load_col) == F.lit(load)) & (F.col(batch).isNull() | F.col(batch).isin(ids)))
    keep = hist.where(F.col(load_col).isin(stale) & cond)
    emptied = [f"{load_col}={load}" for load, ids in keep_in.items() if not ids and load not in unnamed]
    cols = [c for c in keep.columns if c != load_col] + [load_col]
    return replace_partitions(keep.select(*cols), path, [load_col], fmt, emptied=emptied)
