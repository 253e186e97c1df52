"""Small file-system helpers over Hadoop's FileSystem, so paths may live on any store
Spark can reach (local disk in tests, HDFS or object stores on a cluster)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import SparkSession


#: The id of the write job in the names of Spark's data files.
_JOB = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging and scratch only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small file that appears complete or not at all."""
    fs, p = _fs(spark, f"{path}.writing-{stamp()}")
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename(spark, p.toString(), path)


def read_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """The small files of a folder by name, in order of their names; those still being written left out."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    found = sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile() and ".writing-" not in s.getPath().getName())
    texts = {}
    for name in (n for n in found if not n.endswith(".crc")):
        stream = fs.open(_fs(spark, name)[1])
        texts[name.rsplit("/", 1)[-1]] = bytes(stream.readAllBytes()).decode("utf-8")
        stream.close()
    return texts


def write_jobs(spark: SparkSession, path: str) -> list[str]:
    """The write jobs whose data files lie below ``path``: few, however many files there are."""
    names = {f.rsplit("/", 1)[-1] for f, _ in data_files(spark, path)}
    return sorted({(_JOB.search(name) or [name])[0] for name in names})


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files below ``path`` (recursively) with their sizes, skipping hidden and marker files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out, root = [], fs.makeQualified(p).toString()
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        rel = st.getPath().toString()[len(root):]
        if name.startswith(("_", ".")) or any(part.startswith(("_", ".")) for part in rel.split("/")[:-1]):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def _leaves(spark: SparkSession, path: str) -> list[str]:
    """Relative names of the innermost ``column=value`` folders below ``path``."""
    inner = [d.rstrip("/").rsplit("/", 1)[-1] for d in list_dirs(spark, path)]
    inner = [name for name in inner if "=" in name]
    return [f"{name}/{rest}".rstrip("/") for name in inner for rest in _leaves(spark, f"{path}/{name}") or [""]]


def swap_in(spark: SparkSession, staged: str, path: str, by_partition: bool = False) -> list[str]:
    """Put complete staged contents in place of the table, or of single partitions, at ``path``.

    One rename marks them as committed; :func:`finish_swap` then does the rest, now or, if the
    process stops at any point, when the table is next opened.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    finish_swap(spark, path)
    rename(spark, staged, f"{parent}/_committed/{name}{'-partitions' if by_partition else ''}")
    return finish_swap(spark, path)


def swap_in_together(spark: SparkSession, staged: str, parent: str) -> None:
    """Put every staged table below ``staged`` in place below ``parent``: all of them or none.

    One rename commits them; a stop after it is made good when any table there is next opened.
    """
    _finish_together(spark, parent)
    rename(spark, staged, f"{parent}/_committed-together/{stamp()}")
    _finish_together(spark, parent)


def _finish_together(spark: SparkSession, parent: str) -> None:
    for group in sorted(list_dirs(spark, f"{parent}/_committed-together")):
        for staged in list_dirs(spark, group):
            name = staged.rstrip("/").rsplit("/", 1)[-1]
            if exists(spark, f"{parent}/{name}"):
                rename(spark, f"{parent}/{name}", f"{parent}/_replaced/{name}-{stamp()}")
            rename(spark, staged, f"{parent}/{name}")
        rename(spark, group, f"{parent}/_replaced/together-moved-{stamp()}")


def finish_swap(spark: SparkSession, path: str) -> list[str]:
    """Complete a committed replacement that was interrupted; returns the partitions replaced.

    What is replaced moves to ``<parent>/_replaced``. An empty staged partition only removes.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    _finish_together(spark, parent)
    aside = f"{parent}/_replaced/{name}-{stamp()}"
    whole, parts = f"{parent}/_committed/{name}", f"{parent}/_committed/{name}-partitions"
    if exists(spark, whole):
        if exists(spark, path):
            rename(spark, path, aside)
        rename(spark, whole, path)
    replaced = []
    if exists(spark, parts):
        replaced = _leaves(spark, parts)
        for part in replaced:
            if exists(spark, f"{path}/{part}"):
                rename(spark, f"{path}/{part}", f"{aside}/{part}")
            if data_files(spark, f"{parts}/{part}"):
                rename(spark, f"{parts}/{part}", f"{path}/{part}")
        # The emptied frame is kept with the replaced rows: an earlier run may have made it.
        rename(spark, parts, f"{parent}/_replaced/{name}-moved-{stamp()}")
    return replaced


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
