"""Language of texts by known words first and shorter and shorter letter groups for unseen ones."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Bounds of the model: training texts, and words and letter groups kept per language.
TRAINING_TEXTS = 20_000
#: However many languages share the training texts, each has a part of at least this many.
LEAST_PART = 50
MODEL_WORDS = 20_000
MODEL_GRAMS = 20_000
#: Words whose scores a worker remembers.
REMEMBERED = 300_000
LETTERS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and letter groups in each language."""

    def __init__(self, languages: list[str], counts: Iterable[tuple[str, int, str, int]]):
        """``counts``: language, group length (0 for a whole word), word or group, occurrences."""
        self.languages = languages
        place = {language: i for i, language in enumerate(languages)}
        tables: dict[int, dict[str, np.ndarray]] = {n: {} for n in range(LONGEST_GRAM + 1)}
        for language, size, part, count in counts:
            row = tables[size].setdefault(part, np.zeros(len(languages)))
            row[place[language]] += count
        self._words: dict[str, int] = {}
        self._groups: dict[str, int] = {}
        rows = []
        for size, table in tables.items():
            totals = sum(table.values(), np.zeros(len(languages))) + 0.5 * (len(table) + 1)
            places = self._groups if size else self._words
            for part, row in table.items():
                # Groups of words shorter than the group are known by their own length.
                if not size or len(part) == size:
                    places[part] = len(rows)
                    rows.append(np.log((row + 0.5) / totals) / (size or 1))
        self._logs = np.array(rows).reshape(len(rows), len(languages))

    def word(self, word: str) -> np.ndarray:
        """The word's log frequencies, or the sum of those of the longest known groups at each place.

        A group weighs the less, the longer it is, as its letters are in several groups.
        """
        known = self._words.get(word)
        if known is not None:
            return self._logs[known]
        padded, find, places = f"^{word}$", self._groups.get, []
        for at in range(len(padded) - 1):
            for end in range(at + LONGEST_GRAM, at, -1):
                known = find(padded[at:end])
                if known is not None:
                    places.append(known)
                    break
        return np.add.reduce(self._logs[places], axis=0) if places else np.zeros(len(self.languages))


class _Remembered(dict):
    """The place of each word in ``scores``, which grows as words are met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.scores = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        place = len(self)
        if place == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        # The pattern also takes signs such as ² for letters; they part words as in training.
        if word.isalpha():
            self.scores[place] = self.model.word(word)
        else:
            parts = "".join(c if c.isalpha() else " " for c in word).split()
            self.scores[place] = sum(map(self.model.word, parts), np.zeros(len(self.model.languages)))
        self[word] = place
        return place


@lru_cache(maxsize=1)
def _remembered(shared: Broadcast) -> _Remembered:
    return _Remembered(shared.value)


def _part_of_each(sizes: Iterable[int], limit: int) -> float:
    """The most texts to take of any language so that all take ``limit`` together."""
    sizes, left = sorted(sizes), limit
    for place, size in enumerate(sizes):
        part = left / (len(sizes) - place)
        if size > part:
            return max(part, LEAST_PART)
        left -= size
    return max(limit, LEAST_PART)


def _training_texts(texts: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` distinct texts, dealt evenly to the languages; small languages give all they have."""
    texts = texts.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in texts.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    part = _part_of_each(sizes.values(), limit)
    shares = [(lang, min(1.0, part / size)) for lang, size in sizes.items()]
    shares = F.broadcast(texts.sparkSession.createDataFrame(shares, "lang string, share double"))
    chosen = texts.join(shares, "lang").filter(F.pmod("hash", F.lit(1_000_000_007)) < F.col("share") * 1_000_000_007)
    return chosen.select("lang", "text", "hash").dropDuplicates(["lang", "hash"])


def learn(texts: DataFrame, limit: int = TRAINING_TEXTS) -> LanguageModel:
    """The model of ``texts`` (``text``, ``lang``), from a fixed choice of about ``limit`` of them.

    Copies of a text count once. The limit is divided among the languages, and one with fewer texts
    than its part gives all of them and leaves the rest to the others.
    Words and letter groups are counted by Spark. MODEL_WORDS and LONGEST_GRAM * MODEL_GRAMS of the
    most frequent of each language are chosen; the driver gets their counts in all languages.
    """
    chosen = _training_texts(texts, limit)
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("part"))
    words = words.groupBy("lang", "part").count().select("lang", F.lit(0).alias("size"), "part", "count")
    padded = F.concat(F.lit("^"), "part", F.lit("$"))

    def groups(size: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        part = F.transform(places, lambda at: F.substring(padded, at, F.lit(size)))
        return F.transform(part, lambda p: F.struct(F.lit(size).alias("size"), p.alias("part")))

    sizes = [groups(size) for size in range(1, LONGEST_GRAM + 1)]
    grams = words.select("lang", "count", F.explode(F.concat(*sizes)).alias("gram"))
    grams = grams.groupBy("lang", "gram").agg(F.sum("count").alias("count")).select("lang", "gram.size", "gram.part", "count")
    order = Window.partitionBy("lang", "size").orderBy(F.desc("count"), "part")
    kept = words.union(grams).withColumn("place", F.row_number().over(order))
    kept = kept.withColumn("place", F.min("place").over(Window.partitionBy("size", "part")))
    kept = kept.filter(F.col("place") <= F.when(F.col("size") == 0, MODEL_WORDS).otherwise(MODEL_GRAMS))
    rows = kept.select("lang", "size", "part", "count").collect()
    return LanguageModel(sorted({r["lang"] for r in rows}), rows)


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``row`` (the input row, whatever its columns), ``lang_pred`` and its probability ``score``.

    Texts that are NULL or have no letter, and all texts of a model without languages, get ``und``
    with a score of 0. Whole texts are read; ties go to the language first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def detect(column: pd.Series) -> pd.DataFrame:
        languages = shared.value.languages
        known, out = _remembered(shared), []
        for value in column:
            found = LETTERS.findall(value.lower()) if value and languages else []
            if not any(map(str.isalpha, found)) and not any(c.isalpha() for run in found for c in run):
                out.append((UNKNOWN, 0.0))
                continue
            if len(known) > REMEMBERED:
                known.clear()
            places, times = np.unique(np.fromiter(map(known.__getitem__, found), np.int64, len(found)), return_counts=True)
            totals = times @ known.scores[places]
            best = int(totals.argmax())
            out.append((languages[best], 1 / math.fsum(np.exp(np.maximum(totals - totals[best], -700)))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), detect(F.col(text)).alias("found"))
    return found.select("row", "found.lang_pred", "found.score")
