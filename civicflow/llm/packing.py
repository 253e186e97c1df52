"""Packing of tokenised examples into training sequences under several limits at once.

Every task packs the examples of its own partition, so nothing is shuffled. Each example needs
tokens, one segment and loss-bearing tokens; a sequence has room for so much of each. Into the
open sequence goes the example whose needs have the largest dot product with the room left. When
none fits whole, one is cut to fill the sequence and its rest stays to be placed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.buffers import frugal, row_groups, text_bytes
from civicflow.llm.token_ids import token_ids

#: Columns of a piece: its example's number, first id, number of ids, ids without loss at the example's start.
ROW, START, LENGTH, PROMPT = range(4)
#: Sequence numbers of one task lie within a range of this size.
SEQUENCES_PER_TASK = 1 << 36


def _loss(pieces: np.ndarray) -> np.ndarray:
    ends = pieces[:, START] + pieces[:, LENGTH]
    return np.maximum(0, ends - np.maximum(pieces[:, START], pieces[:, PROMPT]))


def fill_sequences(pieces: np.ndarray, limits: tuple[int, int, int]) -> tuple[list[np.ndarray], np.ndarray]:
    """Full sequences, and the pieces left over, which fit one sequence.

    ``limits`` are those on tokens, segments and loss-bearing tokens. Every piece has a token.
    """
    bounds = np.array(limits, float)
    needs = np.column_stack([pieces[:, LENGTH], np.ones(len(pieces)), _loss(pieces)])
    waiting, full = np.ones(len(pieces), bool), []
    pieces = pieces.copy()
    while True:
        room, inside = bounds.copy(), []
        while waiting.any():
            fits = waiting & (needs <= room).all(axis=1)
            scores = np.where(fits, (needs / bounds) @ (room / bounds), -1)
            best = int(scores.argmax())
            if fits[best]:
                inside.append(pieces[best].copy())
                room -= needs[best]
                waiting[best] = False
                continue
            if min(room) < 1:
                break
            longest = int(np.where(waiting, pieces[:, LENGTH], -1).argmax())
            part = pieces[longest].copy()
            free = max(0, part[PROMPT] - part[START])
            part[LENGTH] = min(room[0], free + room[2], part[LENGTH] - 1)
            inside.append(part)
            pieces[longest, START] += part[LENGTH]
            pieces[longest, LENGTH] -= part[LENGTH]
            needs[longest] = pieces[longest, LENGTH], 1, _loss(pieces[longest : longest + 1])[0]
            room -= part[LENGTH], 1, _loss(part[None])[0]
        if not waiting.any() and (not inside or min(room) >= 1):
            return full, np.array(inside, np.int64).reshape(-1, 4)
        full.append(np.array(inside, np.int64))


def cut_to_powers_of_two(pieces: np.ndarray) -> list[np.ndarray]:
    """The pieces of one sequence as sequences whose lengths are powers of two, longest first."""
    out, total, at = [], int(pieces[:, LENGTH].sum()), 0
    pieces = pieces.copy()
    while total:
        size = 1 << (total.bit_length() - 1)
        total -= size
        inside = []
        while size:
            part = pieces[at].copy()
            part[LENGTH] = min(size, part[LENGTH])
            size -= part[LENGTH]
            pieces[at, START] += part[LENGTH]
            pieces[at, LENGTH] -= part[LENGTH]
            at += pieces[at, LENGTH] == 0
            inside.append(part)
        out.append(np.array(inside, np.int64))
    return out


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Pieces of examples with their places in sequences of at most ``max_tokens`` ids.

    An example is the ids of ``prompt`` (a column whose ids bear no loss; none by default), those
    of ``text`` and ``end_id``. NULL texts count as empty, so every row has at least one id.
    Each id lies in exactly one piece. Sequences are full, but for those at a segment or loss
    limit and the last of a task, which is cut into lengths that are powers of two and so need no
    padding. Returns the key, ``start``, ``length``, ``ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Rows with a repeated or NULL key are packed
    like any other.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    end = np.array([end_id], "<u4").tobytes()
    columns = [F.col(key).alias("key"), F.col(text).alias("text")] + ([F.col(prompt).alias("prompt")] if prompt else [])
    kind = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        numbers = iter(range((TaskContext.get().partitionId()) * SEQUENCES_PER_TASK, 1 << 62))
        left, keys, ids = np.zeros((0, 4), np.int64), None, []

        def rows(sequences: list[np.ndarray]) -> pa.RecordBatch:
            sizes = [len(s) for s in sequences]
            flat = np.concatenate(sequences)
            ends = np.cumsum(flat[:, LENGTH])
            firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            offsets = ends - flat[:, LENGTH]
            offsets -= np.repeat(offsets[firsts], sizes)
            return pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(flat[:, ROW])),
                    pa.array(flat[:, START]),
                    pa.array(flat[:, LENGTH]),
                    pa.array([ids[r][4 * s : 4 * (s + n)] for r, s, n in flat[:, :3].tolist()], pa.binary()),
                    pa.array([len(ids[r]) // 4 for r in flat[:, ROW].tolist()], pa.int64()),
                    pa.array(np.repeat([next(numbers) for _ in sequences], sizes)),
                    pa.array(offsets),
                ],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data = memoryview(data)
            prompts = batch.column("prompt").to_pylist() if prompt else None
            for first, last in row_groups(offsets):
                # What the group before has left over comes along, renumbered.
                old = np.unique(left[:, ROW])
                left[:, ROW] = np.searchsorted(old, left[:, ROW])
                part = batch.column("key").slice(first, last - first)
                keys = pa.concat_arrays([keys.take(pa.array(old)), part]) if len(old) else part
                ids = [ids[i] for i in old.tolist()]
                heads = []
                for i in range(first, last):
                    head = encoder.of((prompts[i] or "").encode()) if prompts else b""
                    heads.append(len(head) // 4)
                    ids.append(head + encoder.of(bytes(data[offsets[i] : offsets[i + 1]])) + end)
                rows_now = np.arange(len(old), len(ids))
                fresh = np.column_stack([rows_now, 0 * rows_now, [len(ids[i]) // 4 for i in rows_now], heads])
                full, left = fill_sequences(np.concatenate([left, fresh]).astype(np.int64), limits)
                if full:
                    yield rows(full)
        if len(left):
            yield rows(cut_to_powers_of_two(left))

    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(*columns).mapInArrow(frugal(packed), schema).withColumnRenamed("key", key)
