"""Reading delivered files: one file in any format, and one batch per delivered file.

Period drops are found by rendering a path template once per period; a template may hold
glob characters, so ``poblacion{{ year }}*.csv`` also finds corrected and re-delivered files
of a period. Every matched file is one batch whose id is its file name without the last
extension; files of the same name are told apart by their folders. A delivery may be compressed:
the ending that says so, such as ``.gz``, is no part of its name. Files are read with their own headers: files that share a header are read in one
scan with that schema, and the per-header scans are combined by column name, so reordered
columns line up and a column missing from a file reads as NULL. Rows are tagged with their
batch id from the scan's hidden ``_metadata`` column.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicflow.operators.checks import missing_required

_YEAR = re.compile(r"\{\{\s*year\s*\}\}")
_COMPRESSED = re.compile(r"\.(gz|bz2|zst|deflate|snappy|lz4)$")
BATCH = "file_id"
#: Files whose header lines are read at once.
HEADER_READERS = 16


class MissingInput(FileNotFoundError):
    """Raised when an input path does not exist."""


class MissingColumns(ValueError):
    """Raised when a delivered file lacks required columns; nothing is loaded."""


class ConflictingTypes(TypeError):
    """Raised when two files give one column different types."""


@dataclass
class Dataset:
    """All batches of an input as one DataFrame, plus the ids.

    ``batch_ids`` lists every batch in string order, including batches without rows. ``batch`` names
    the column with each row's batch id: ``file_id``, or another name where the data have that column
    themselves. ``schemas`` holds the columns of each batch in the order in which it was delivered.
    """

    df: DataFrame
    batch_ids: list[str] = field(default_factory=list)
    files: dict[str, str] = field(default_factory=dict)
    batch: str = BATCH
    schemas: dict[str, StructType] = field(default_factory=dict)

    def step(self, df: DataFrame) -> Dataset:
        """The same batches after a step that may have added or replaced columns."""
        types = {f.name: f for f in df.schema.fields if f.name != self.batch}
        own = {b: [types[n] for n in s.names if n in types] for b, s in self.schemas.items()}
        new = [f for f in types.values() if f.name not in self.df.columns]
        return Dataset(df, self.batch_ids, self.files, self.batch, {b: StructType(fields + new) for b, fields in own.items()})

    @property
    def last_id(self) -> str | None:
        return self.batch_ids[-1] if self.batch_ids else None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def expand(spark: SparkSession, pattern: str) -> list[str]:
    """Qualified paths matching a path or glob, sorted; empty when nothing matches."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if not found:
        return []
    return sorted(fs.makeQualified(s.getPath()).toString() for s in found)


def decoded(uri: F.Column) -> F.Column:
    """A file URI reported by the scan, percent-decoded (a literal ``+`` stays itself)."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def delivered_name() -> F.Column:
    """The name of the file that a row was scanned from, without the ending of a compressed file."""
    return F.regexp_replace(decoded(F.col("_metadata.file_name")), _COMPRESSED.pattern, "")


def _same_form(uri: str) -> str:
    return re.sub(r"^file:/+", "file:/", uri)


def _scan_path() -> F.Column:
    return F.regexp_replace(decoded(F.col("_metadata.file_path")), r"^file:/+", "file:/")


def _folders(spark: SparkSession, paths: list[str]) -> set[str]:
    out = set()
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.getFileStatus(p).isDirectory():
            out.add(path)
    return out


def read_file(spark: SparkSession, path: str, fmt: str, options: Mapping[str, str] | None = None, schema=None) -> DataFrame:
    """Read one path in any Spark format with pass-through reader options.

    A path that does not exist fails at once with an error naming it.
    """
    if not expand(spark, path):
        raise MissingInput(f"input path does not exist: {path}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _has_header_line(fmt: str, opts: Mapping[str, str]) -> bool:
    return fmt.lower() == "csv" and str(opts.get("header", "false")).lower() == "true"


def header_names(spark: SparkSession, path: str, opts: Mapping[str, str]) -> list[str]:
    """Column names from the first line of a delimited file (or of the first file of a
    folder), read through the file system without running a Spark job."""
    fs, p = _fs(spark, path)
    target = p
    if fs.getFileStatus(p).isDirectory():
        names = sorted(
            st.getPath().toString() for st in fs.listStatus(p)
            if st.isFile() and not st.getPath().getName().startswith(("_", "."))
        )
        if not names:
            return []
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(names[0])
    jio, jvm = spark.sparkContext._jvm.java.io, spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(target)
    stream = fs.open(target) if codec is None else codec.createInputStream(fs.open(target))
    reader = jio.BufferedReader(jio.InputStreamReader(stream, opts.get("encoding", opts.get("charset", "UTF-8"))))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    line = line.lstrip("\ufeff")
    sep = opts.get("sep", opts.get("delimiter", ","))
    quote = opts.get("quote", '"')
    return [c.strip(quote) if quote else c for c in line.split(sep)]


def render_periods(template: str, periods: Sequence[str]) -> list[tuple[str, str]]:
    """(period, path) for each period; a template without a placeholder gives one path."""
    if not _YEAR.search(template):
        return [("", template)]
    if not periods:
        raise ValueError(f"template {template!r} needs at least one period")
    seen: dict[str, str] = {}
    for p in periods:
        seen.setdefault(_YEAR.sub(str(p).strip(), template), str(p).strip())
    return [(per, path) for path, per in seen.items()]


def file_id(path: str) -> str:
    name = _COMPRESSED.sub("", path.rstrip("/").rsplit("/", 1)[-1])
    return name.rsplit(".", 1)[0] if "." in name else name


def batch_ids(paths: Sequence[str]) -> dict[str, str]:
    """An id for each path: its file name without extension where that is unique among them.

    Others get as many of their folders added as tell them apart, then the extension. The ids depend
    on the set of paths alone, not on their order.
    """
    names = {}
    for path in paths:
        *folders, name = path.rstrip("/").split("/")
        stem = file_id(path)
        names[path] = ["_".join([stem, *folders[len(folders) - n :]]) for n in range(len(folders) + 1)] + [f"{name}_{'_'.join(folders)}", path]
    used = dict.fromkeys(names, 0)
    while True:
        ids = {path: names[path][place] for path, place in used.items()}
        times = Counter(ids.values())
        clashing = [path for path, i in ids.items() if times[i] > 1]
        if not clashing:
            return ids
        for path in clashing:
            used[path] += 1


def read_periods(
    spark: SparkSession,
    template: str,
    periods: Sequence[str],
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
    provenance: bool = False,
    schema: StructType | str | None = None,
) -> Dataset:
    """Read one batch per delivered file found for the periods; see the module docstring.

    ``required`` column names are checked in every file's header before anything is read
    in full; a file lacking one stops the load. With ``provenance``, rows also carry the
    source file's name, size and modification time, taken at the scan. ``schema`` is needed for
    formats that would guess one from the data.
    """
    found: list[str] = []
    for period, pattern in render_periods(template, periods):
        matched = expand(spark, pattern)
        if not matched:
            raise MissingInput(f"no file for period {period!r}: {pattern}")
        found += matched
    files = batch_ids(found)
    opts = dict(options or {})
    schemas, delivered = {}, {}
    if _has_header_line(fmt, opts):
        # Group files by their header line (read directly, a few bytes per file), then let
        # Spark resolve one schema per distinct header.
        by_header: dict[tuple, list[str]] = {}
        with ThreadPoolExecutor(HEADER_READERS) as readers:
            for path, names in zip(files, readers.map(lambda path: header_names(spark, path, opts), files)):
                by_header.setdefault(tuple(names), []).append(path)
        probes = [(names, group) for names, group in by_header.items()]
    else:
        probes = [((), [path]) for path in files]
    frames = {}
    for _, group in probes:
        reader = spark.read.format(fmt).options(**opts)
        head = (reader.schema(schema) if schema is not None else reader).load(group)
        delivered |= {files[path]: head.schema for path in group}
        if required:
            lacking = missing_required(head, required)
            if lacking:
                raise MissingColumns(f"{', '.join(group)} lack required columns {lacking}")
        key = head.schema.json()
        schemas[key] = head.schema
        frames.setdefault(key, []).append(head)
    types: dict[str, object] = {}
    for sch in schemas.values():
        for f in sch.fields:
            if f.name in types and types[f.name] != f.dataType:
                raise ConflictingTypes(f"column {f.name!r} is {types[f.name]} in one file and {f.dataType} in another")
            types[f.name] = f.dataType
    batch = BATCH
    while batch.lower() in {name.lower() for name in types}:
        batch = f"_{batch}"
    # Rows are tagged with the batch of the input they were read from: files by their name,
    # or a map lookup of the scanned path where names repeat; folders (Spark reports the files
    # inside) by path prefix.
    scanned = _scan_path()
    folders = _folders(spark, list(files))
    by_name = not folders and all(fid == file_id(path) for path, fid in files.items())
    plain = {_same_form(p): fid for p, fid in files.items() if p not in folders and not by_name}
    batch_of = F.element_at(F.create_map(*[F.lit(x) for kv in plain.items() for x in kv]), scanned) if plain else None
    if by_name:
        batch_of = F.regexp_replace(delivered_name(), r"\.[^.]*$", "")
    if folders:
        by_prefix = None
        for path in sorted(folders, key=len, reverse=True):
            pfx = _same_form(path).rstrip("/") + "/"
            by_prefix = (F.when if by_prefix is None else by_prefix.when)(scanned.startswith(F.lit(pfx)), F.lit(files[path]))
        batch_of = by_prefix if batch_of is None else F.coalesce(batch_of, by_prefix)
    parts = []
    for key, dfs in frames.items():
        for df in dfs:
            extra = [batch_of.alias(batch)]
            if provenance:
                extra += [
                    delivered_name().alias("file_name"),
                    F.col("_metadata.file_size").alias("file_size"),
                    F.col("_metadata.file_modification_time").alias("file_modified"),
                ]
            parts.append(df.select(*df.columns, *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return Dataset(out, sorted(files.values()), files, batch, delivered)


def with_provenance(df: DataFrame) -> DataFrame:
    """Add the source file's name, size and modification time; call it right at the scan."""
    return df.select(
        "*",
        delivered_name().alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def dataset_from_rows(rows: DataFrame, files: DataFrame, columns: Sequence[str] = ("provincia", "municipio", "sexo", "total"), with_rows_only: bool = False) -> Dataset:
    """A dataset from rows already loaded with their ``source_file``, one batch per listed file.

    The batch id list is read from the file manifest, which is small by nature.
    """
    names = [r[0] for r in files.select("file_name").collect()]
    if with_rows_only:
        present = {r[0] for r in rows.select("source_file").distinct().collect()}
        names = [n for n in names if n in present]
    df = rows.select(F.regexp_replace("source_file", r"\.[^./]*$", "").alias(BATCH), *columns)
    return Dataset(df, sorted(file_id(n) for n in names), {n: file_id(n) for n in names})
