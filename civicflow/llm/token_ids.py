"""Token ids of whole texts inside tasks, by the tokenizer's own library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from string import ascii_letters, punctuation
from unicodedata import is_normalized

import numpy as np

from civicflow.llm.token_counts import SPLIT_PATTERN, byte_letters

MARKS = punctuation.encode()
_LETTERS = dict(enumerate(byte_letters()))
_IS_MARK = np.isin(np.arange(256), list(MARKS))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

#: Words that a worker remembers: this many used lately, and at most as many from before them.
RECENT_WORDS = 200_000
LONGEST_KNOWN = 64


def marks_apart(text: bytes) -> bytes:
    """``text`` with a space between each ASCII letter and a mark after it, where a token ends anyway."""
    data = np.frombuffer(text, np.uint8)
    places = np.flatnonzero(_IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]) + 1
    return np.insert(data, places, ord(" ")).tobytes()


class TokenIds(dict):
    """Ids as little-endian unsigned 32-bit integers; caches the ids of words.

    Only for tokenizer files that drop white space are texts encoded word by word, as no token
    then spans two words. Texts are encoded whole for all others.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._before: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        specials = [re.escape(t.content.encode()) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(specials) or b"(?!)").search
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = json.dumps(SPLIT_PATTERN) in json.dumps(json.loads(self._tokenizer.pre_tokenizer.__getstate__()))

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._before.get(word)
        if ids is None:
            if not word.isalpha():  # true for ASCII letters alone
                stem = word.rstrip(MARKS)
                if stem != word and b"|>" not in word and (stem[-1:].isalpha() or stem.decode()[-1:].lower().isalpha()):
                    return self[stem] + self[word[len(stem) :]]  # a run of letters ends before a mark
            ids = self._new(word)
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def _new(self, word: bytes) -> bytes:
        if self._special(word):
            return self._encode(word.decode())
        if word.isalpha():
            letters = word.lower().decode()
        else:
            text = word.decode()
            if not (text.isalpha() and text.islower() and is_normalized("NFC", text)):
                return self._encode(text)
            letters = word.decode("latin-1").translate(_LETTERS)
        # One run of lower-case letters needs no normalising and splitting.
        return array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()

    def of(self, text: bytes) -> bytes:
        """The ids of one text in UTF-8, without begin, end or padding tokens."""
        if not self._by_word:
            return self._encode(text.decode())
        if len(self) > RECENT_WORDS:
            # Words not used since the last time are forgotten.
            self._before = dict(self)
            self.clear()
        if b"<|" not in text:
            text = marks_apart(text.lower())  # A-Z alone; special tokens have letters of both cases and marks
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this worker process."""
    return TokenIds(path)
