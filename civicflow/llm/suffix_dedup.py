"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a corpus has one entry per byte, each compared by hundreds of bytes: far more
than the corpus itself. Here it is sparse. In every string of the wanted length one gram is
selected by its hash, so equal strings select the same gram at the same place, and neighbouring
strings mostly share theirs. A stretch of strings that share a gram is one entry:

1. Stretches whose gram occurs once in the corpus hold nothing that repeats.
2. Stretches that are equal as a whole repeat as a whole.
3. Of the rest, mostly the ends of repeated passages, one copy each is range-partitioned by gram
   (Spark samples the splitters) and sorted, and each run of equal grams is compared string by
   string, also where it crosses from one batch to the next.
4. A gram with very many stretches, such as a common short passage, would make too long a run. Its
   stretches are divided by longer grams and go through steps 1 to 3 again, until no run is too long.
   What surrounds a passage differs, so most of them drop out at once.

Equal stretches within one text, such as those of a line repeated over and over, are one entry with
all their starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.buffers import RangeHashes, frugal, mix, row_groups, text_bytes

#: Low bits of a selection that hold the place; ties go to the first place, which copies share.
PLACE_BITS = np.uint64(31)
#: Stretches of one gram that a task compares at once; those of more common grams are divided first.
LONGEST_RUN = 1_000


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the least of ``width`` values from there on."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def grams_of(length: int) -> list[int]:
    """Sizes of the grams that divide strings of ``length`` bytes; the last is the string itself."""
    return sorted({max(1, length // 4), max(1, length * 3 // 4), max(1, length * 15 // 16), length})


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, gram, hash, first and last start of every stretch of strings that share a gram of ``gram`` bytes."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    hashes = RangeHashes(data)
    grams = hashes.sliding(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    chosen = _least_ahead((grams >> PLACE_BITS << PLACE_BITS) | places, length - gram + 1)
    chosen = (chosen & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    # A string must end within its text.
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[texts + 1])
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    changes = np.flatnonzero(np.diff(chosen[starts])) + 1
    first, last = starts[np.append(0, changes)], starts[np.append(changes - 1, len(starts) - 1)]
    place = (chosen[first] - first).astype(np.uint64)
    whole = mix(hashes.of(first, last + length) + place * np.uint64(0x10001) + (last - first).astype(np.uint64))
    text = texts[first]
    return text, grams[chosen[first]], whole, first - offsets[text], last - offsets[text]


def _gathered(text: np.ndarray, whole: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """One of each text's equal stretches, and where the others of its kind start."""
    order = np.lexsort((whole, text))
    new = np.append(True, (np.diff(text[order]) != 0) | (np.diff(whole[order]) != 0))[: len(order)]
    ends = np.append(0, np.cumsum(~new))[np.append(np.flatnonzero(new), len(order))]
    return order[new], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first[order[~new]], pa.int32()))


def _strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and hash of every string of ``length`` bytes; no row is shorter."""
    counts = np.diff(offsets) - length + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = offsets[rows] - offsets[0] + inner
    return rows, inner, RangeHashes(data[offsets[0] : offsets[-1]]).of(places, places + length)


def _divided(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Stretches divided into those that share a longer gram too, each with its bytes."""
    for batch in batches:
        data, offsets = text_bytes_of_binary(pa.chunked_array([batch.column("bytes")]))
        begin, held = batch.column("first").to_numpy(), memoryview(data)
        for a, b in row_groups(offsets):
            row, grams, whole, first, last = stretches(data, offsets[a : b + 1], length, gram)
            row, low = row + a, offsets[row + a] + first
            parts = [bytes(held[i:j]) for i, j in zip(low.tolist(), (low + last - first + length).tolist())]
            columns = [batch.column(name).take(pa.array(row)) for name in ("text_id", "n")]
            columns += [pa.array(x.view(np.int64)) for x in (grams, whole, begin[row] + first, begin[row] + last)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["text_id", "n", "gram", "whole", "first", "last", "bytes"])


def _repeats_in_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts within stretches sorted by gram; the last gram of a batch waits for the next."""
    held = None

    def compared(table: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes_of_binary(table.column("bytes"))
        times, first = table.column("n").to_numpy(), table.column("first").to_numpy()
        rows, inner, strings = _strings(data, offsets, length)
        order = np.argsort(strings, kind="stable")
        equal = strings[order][1:] == strings[order][:-1]
        again = np.zeros(len(rows), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        again &= times[rows] == 1  # stretches with whole copies are known to repeat
        at = np.flatnonzero(again)
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(rows[at]) != 0)) + 1 if len(at) else at
        low = at[np.append(0, breaks)] if len(at) else at
        high = at[np.append(breaks - 1, len(at) - 1)] if len(at) else at
        found = rows[low]
        return pa.RecordBatch.from_arrays(
            [
                table.column("text_id").combine_chunks().take(pa.array(found)),
                pa.array(first[found] + inner[low], pa.int64()),
                pa.array(first[found] + inner[high], pa.int64()),
            ],
            ["text_id", "first", "last"],
        )

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        grams = table.column("gram").to_numpy()
        cut = int(np.searchsorted(grams, grams[-1], "left")) if len(grams) else 0
        if cut:
            yield compared(table.slice(0, cut))
        held = table.slice(cut)
    if held is not None and len(held):
        yield compared(held)


def text_bytes_of_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and each row's offset."""
    values = column.cast(pa.large_binary()).combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8), offsets


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """(text_id, spans): where strings of ``length`` bytes start that also start elsewhere.

    ``texts`` has ``text_id``, equal for equal texts alone, and ``text``; rows may repeat.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_groups(offsets):
                text, gram, whole, first, last = stretches(data, offsets[a : b + 1], length, size)
                one, others = _gathered(text, whole, first)
                ids = batch.column("text_id").take(pa.array(text[one] + a))
                rest = [pa.array(x[one].view(np.int64)) for x in (gram, whole, first, last)]
                yield pa.RecordBatch.from_arrays([ids, *rest, others], ["text_id", "gram", "whole", "first", "last", "others"])

    size, *longer = grams_of(length)
    entries = texts.mapInArrow(frugal(described), "text_id binary, gram long, whole long, first long, last long, others array<int>")
    entries = entries.withColumns({"first": F.col("first").cast("int"), "last": F.col("last").cast("int")}).checkpoint()
    repeated, kinds = _repeated(entries, F.struct("text_id", "first", "last"))
    starts = F.concat(F.array("first"), "others")
    ranges = F.transform(starts, lambda at: F.struct(at.alias("first"), (at + F.col("last") - F.col("first")).alias("last")))
    spans = _copied(repeated, kinds).select("text_id", ranges.alias("ranges"))
    one_range = F.array(F.struct(F.col("first").cast("int").alias("first"), F.col("last").cast("int").alias("last"))).alias("ranges")

    wanted = kinds.filter("mixed").select("one.text_id", F.struct("gram", "n", "crowded", "one.first", "one.last").alias("entry"))
    wanted = wanted.groupBy("text_id").agg(F.collect_list("entry").alias("entries"))
    sources = texts.join(wanted.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
    width = F.col("entry.last") - F.col("entry.first") + length
    cut = sources.select("text_id", F.col("text").cast("binary").alias("text")).join(wanted, "text_id")
    cut = cut.select("text_id", "text", F.explode("entries").alias("entry")).select(
        "text_id", "entry.gram", "entry.crowded", F.col("entry.n").alias("n"), F.col("entry.first").cast("long").alias("first"),
        F.substring("text", F.col("entry.first") + 1, width).alias("bytes"),
    ).checkpoint()
    # Stretches with whole copies are known to repeat; the others learn it here.
    runs = cut.filter("NOT crowded").drop("crowded")
    crowded = cut.filter("crowded")
    while not crowded.isEmpty():
        gram = longer.pop(0)
        parts = crowded.mapInArrow(
            lambda b, gram=gram: _divided(b, length, gram), "text_id binary, n long, gram long, whole long, first long, last long, bytes binary"
        ).withColumn("others", F.array().cast("array<int>")).checkpoint()
        repeated, kinds = _repeated(parts, F.struct("text_id", "first", "bytes", F.col("n").alias("before")))
        spans = spans.union(_copied(repeated, kinds).filter("n = 1").select("text_id", one_range))
        cut = kinds.filter("mixed").select(
            "one.text_id", "gram", "crowded", F.greatest("n", "one.before").alias("n"), "one.first", "one.bytes"
        ).checkpoint()
        runs = runs.union(cut.filter("NOT crowded").select(runs.columns))
        crowded = cut.filter("crowded")
    runs = runs.repartitionByRange("gram").sortWithinPartitions("gram")
    partly = runs.mapInArrow(frugal(lambda b: _repeats_in_runs(b, length)), "text_id binary, first long, last long")
    return spans.union(partly.select("text_id", one_range)).groupBy("text_id").agg(F.flatten(F.collect_set("ranges")).alias("spans"))


def _repeated(entries: DataFrame, one: Column) -> tuple[DataFrame, DataFrame]:
    """The stretches whose gram occurs more than once, and their kinds: equal ones counted, with one of them.

    ``mixed`` marks grams with different stretches, ``crowded`` those with too many for one task.
    """
    times = F.sum(F.size("others") + 1).alias("n")
    grams = entries.groupBy("gram").agg(times, F.count("*").alias("entries"), (F.min("whole") != F.max("whole")).alias("mixed"))
    grams = grams.filter("n > 1").select("gram", "mixed", (F.col("entries") > LONGEST_RUN).alias("crowded"))
    repeated = entries.join(grams, "gram").checkpoint()
    kinds = repeated.groupBy("gram", "whole", "mixed", "crowded").agg(times, F.first(one).alias("one"))
    return repeated, kinds.checkpoint()


def _copied(repeated: DataFrame, kinds: DataFrame) -> DataFrame:
    """Stretches that occur elsewhere as a whole."""
    copies = kinds.filter("n > 1").select(F.col("gram").alias("g"), F.col("whole").alias("w"))
    return repeated.join(copies, (F.col("gram") == F.col("g")) & (F.col("whole") == F.col("w")), "left_semi")


def _whole_characters(data: bytes, first: int, last: int) -> tuple[int, int]:
    """The range widened to the UTF-8 characters that it cuts through."""
    for _ in range(3):
        first -= 0 < first < len(data) and data[first] & 0xC0 == 0x80
        last += last < len(data) and data[last] & 0xC0 == 0x80
    return first, last


def _without(text: Column, spans: Column, length: int, characters: bool) -> Column:
    kind = T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed, counts = [], [], []
        for text, parts in zip(texts, found):
            data, runs = (text.as_buffer().to_pybytes() if text.is_valid else b""), []
            ranges = [(p["first"], p["last"] + length) for p in parts.as_py() or ()]
            for first, last in sorted(_whole_characters(data, *r) if characters else r for r in ranges):
                if runs and first <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], last)
                else:
                    runs.append([first, last])
            edges = [0, *(e for run in runs for e in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(data) - len(kept[-1]))
            counts.append(len(runs))
        columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", characters: bool = False) -> DataFrame:
    """Each text without the bytes of any string of ``length`` bytes that also starts elsewhere.

    Elsewhere is another text or another place in the same one; every occurrence goes, judged on
    the texts as given. Returns ``row`` (the input row, whatever its columns), ``kept`` (bytes),
    ``n_removed`` and ``n_spans`` (runs removed). NULL counts as empty; texts shorter than
    ``length`` stay whole, and of repeated longer texts nothing does. With ``characters``, a character
    that is removed in part goes as a whole, so that ``kept`` is valid UTF-8 again.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), whole.alias("text"), F.unhex(F.md5(whole)).alias("text_id"))
    long_ones = rows.filter(F.octet_length("text") >= length).select("text_id", "text")
    spans = repeated_starts(long_ones, length).withColumnRenamed("text_id", "id")
    joined = rows.select("row", "text_id").join(spans, F.col("text_id") == F.col("id"), "left")
    return joined.select("row", _without(F.col("row")[text], F.col("spans"), length, characters).alias("found")).select("row", "found.*")
