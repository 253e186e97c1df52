"""Token counts from a finite-state form of a byte-pair tokenizer.

A byte-pair tokenizer with word-end symbols is compiled into a deterministic transducer. Its
alphabet is the bytes of a word, the last byte of a word being a symbol of its own. A state is
the end of a word's prefix whose tokens later bytes may still change; all tokens before it are
final, and the transition that settles them carries their number. Transitions are compiled when
a text first needs them and kept for the worker's life, up to a bound.

The symbols of many texts are cut into equal chunks that run side by side. The last symbol of a
word leads to the start state from anywhere, so the state map of a chunk is constant from its
first word end on; composing the maps from left to right only has to run each chunk's head from
the state in which the chunk before it ended.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE, LETTER, NUMBER, OTHER = range(4)
#: The word splits that the supported tokenizer files declare.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CHUNK = 512
#: Texts are handled in groups of about this many characters.
GROUP_CHARS = 2_000_000
#: A worker forgets its compiled transitions when it holds more states than this.
MAX_STATES = 100_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    classes[[*range(9, 14), 0x85]] = SPACE
    return classes


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Transducer:
    """The compiled tokenizer: next state and emitted tokens for each state and symbol."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            document = json.load(file)
        model = document["model"]
        splits = json.dumps(document.get("pre_tokenizer"))
        if model.get("type") != "BPE" or not model.get("end_of_word_suffix") or json.dumps(SPLIT_PATTERN) not in splits:
            raise ValueError("only byte-level BPE files with word-end symbols and the known word split can be compiled")
        self.specials = [t["content"] for t in document.get("added_tokens", [])]
        self._end = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._letters = byte_letters()
        self._open = set()
        for token in model["vocab"]:
            stem = token.removesuffix(self._end)
            self._open.update(stem[:n] for n in range(1, len(stem)))
        self._forget()

    def _forget(self) -> None:
        self._rests, self._ids = [""], {"": 0}
        self._columns = np.full(512, -1, np.int32)
        self._width = 0
        self._next = np.full((1024, 64), -1, np.int32)
        self._emits = np.zeros((1024, 64), np.uint16)
        self._cuts: dict[str, tuple[int, ...]] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self._ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _boundaries(self, text: str) -> tuple[int, ...]:
        """Where the tokens of an unfinished word end, its start included."""
        known = self._cuts.get(text)
        if known is None:
            known = (0, *np.cumsum([len(t) for t in self._merge([*text])]).tolist())
            self._cuts[text] = known
        return known

    def _compile(self, state: int, symbol: int) -> None:
        rest, letter = self._rests[state], self._letters[symbol % 256]
        if symbol >= 256:
            follow, emitted = "", len(self._merge([*rest, letter + self._end]))
        else:
            text = rest + letter
            # A later token can only start where the text from there on begins some token.
            settled = set(self._boundaries(text))
            for start in range(len(text)):
                if text[start:] in self._open:
                    settled &= set(self._boundaries(text[:start]))
            cut = max(settled)
            follow, emitted = text[cut:], self._boundaries(text).index(cut)
        if follow not in self._ids:
            self._ids[follow] = len(self._rests)
            self._rests.append(follow)
            if len(self._rests) > len(self._next):
                self._next = np.concatenate([self._next, np.full_like(self._next, -1)])
                self._emits = np.concatenate([self._emits, np.zeros_like(self._emits)])
        column = self._columns[symbol]
        self._next[state, column] = self._ids[follow]
        self._emits[state, column] = emitted

    def _column_numbers(self, symbols: np.ndarray) -> np.ndarray:
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=512)):
            if self._columns[symbol] < 0:
                self._columns[symbol] = self._width
                self._width += 1
        while self._width > self._next.shape[1]:
            more = ((0, 0), (0, self._next.shape[1]))
            self._next = np.pad(self._next, more, constant_values=-1)
            self._emits = np.pad(self._emits, more)
        return self._columns[symbols]

    def _run(self, symbols, columns, starts, ends, states, emitted) -> np.ndarray:
        """Run all ranges side by side; fills ``emitted`` and returns the states at their ends."""
        order = np.argsort(starts - ends, kind="stable")
        at, lengths, now = starts[order], (ends - starts)[order], states[order].copy()
        for step in range(int(lengths[0]) if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -step, "left"))
            here, state = at[:live] + step, now[:live]
            column = columns[here]
            follow = self._next[state, column]
            if (missing := np.flatnonzero(follow < 0)).size:
                for pair in np.unique(state[missing].astype(np.int64) * 512 + symbols[here[missing]]).tolist():
                    self._compile(*divmod(pair, 512))
                follow = self._next[state, column]
            emitted[here] = self._emits[state, column]
            now[:live] = follow
        out = np.empty_like(now)
        out[order] = now
        return out

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens emitted at each symbol of a run of whole words."""
        if len(self._rests) > MAX_STATES:
            self._forget()
        columns = self._column_numbers(symbols)
        emitted = np.zeros(len(symbols), np.int32)
        starts = np.arange(0, len(symbols), CHUNK)
        ends = np.minimum(starts + CHUNK, len(symbols))
        word_ends = np.flatnonzero(symbols >= 256)
        heads = np.minimum(np.append(word_ends, len(symbols))[np.searchsorted(word_ends, starts)] + 1, ends)
        heads[:1] = 0
        left = self._run(symbols, columns, heads, ends, np.zeros(len(starts), np.int32), emitted)
        # A chunk that lies within one word passes on what it was given, so those run in turn.
        waiting = np.flatnonzero(heads > starts)
        whole = (heads == ends) & (symbols[ends - 1] < 256)
        for chunk in waiting[whole[waiting]].tolist():
            one = slice(chunk, chunk + 1)
            left[one] = self._run(symbols, columns, starts[one], heads[one], left[chunk - 1 : chunk], emitted)
        waiting = waiting[~whole[waiting]]
        self._run(symbols, columns, starts[waiting], heads[waiting], left[waiting - 1], emitted)
        return emitted

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        special = np.zeros(len(texts), np.int64)
        plain = []
        for i, text in enumerate(texts):
            for token in self.specials:
                if token in text:
                    special[i] += text.count(token)
                    text = text.replace(token, " ")
            # Case is folded letter by letter, so a final sigma stays an ordinary one.
            plain.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() + " ")
        joined = "".join(plain)
        ends = np.cumsum([len(t) for t in plain])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        last = _last_of_word(points)
        sizes = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        byte_ends = np.cumsum(sizes)
        symbols = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)
        symbols[byte_ends[last] - 1] += 256
        in_word = np.repeat(_classes()[points] != SPACE, sizes)
        totals = np.zeros(len(symbols) + 1, np.int64)
        emitted = np.zeros(len(symbols), np.int64)
        emitted[in_word] = self.emissions(symbols[in_word])
        np.cumsum(emitted, out=totals[1:])
        return special + np.diff(totals[byte_ends[ends - 1]], prepend=0)


def _last_of_word(points: np.ndarray) -> np.ndarray:
    """Whether each character ends a word, as the split pattern cuts them."""
    classes = _classes()[points]
    starts = np.ones(len(points) + 1, bool)
    starts[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == NUMBER)
    # A lone apostrophe takes the contraction after it along; what follows starts a new word.
    marks = np.flatnonzero(points == ord("'"))
    marks = marks[starts[marks] & starts[marks + 1]]
    marks = marks[classes[marks + 1] == LETTER]
    one, two = points[marks + 1], points[np.minimum(marks + 2, len(points) - 1)]
    is_one = np.isin(one, [ord(c) for c in "stmd"])
    is_two = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
    starts[marks[is_one | is_two] + 1] = False
    starts[marks[is_one] + 2] = True
    starts[marks[is_two] + 3] = True
    return starts[1:] & (classes != SPACE)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The compiled tokenizer of this worker process."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``row`` (the input row, whatever its columns) and ``n_tokens`` of its text.

    Counts equal those of the tokenizer's own library without added begin or end tokens; special
    strings inside a text count as one token. NULL and empty texts have 0 tokens. Texts of any
    length are read whole; repeated rows each get their count. ``tokenizer_path`` must be readable
    on every worker.
    """

    @F.pandas_udf("long")
    def tokens(column):
        import pandas as pd

        counter, found = transducer(tokenizer_path), []
        for group in text_groups(column.fillna("").tolist()):
            found.append(counter.count(group))
        return pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    return docs.select(F.struct("*").alias("row"), tokens(F.col(text)).alias("n_tokens"))


def text_groups(texts: list[str], limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``limit`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
