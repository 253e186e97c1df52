"""Quality rules as weak supervision: rules vote, their accuracies are estimated, votes are weighed.

Each rule looks at statistics of a text and says good, bad or nothing. No rule is trusted as it
stands, and no single vote decides: expectation-maximisation over the vote patterns of the whole corpus estimates how often
each rule speaks and is right for good and for bad texts. A text is kept if it is probably good
given all votes. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STEPS = 12


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` and counts over each whole text; NULL has no words.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_dup_lines`` (lines with a
    word that equal an earlier one); ``n_repeat_words`` (words inside 5-word windows that occur
    twice or more); ``n_lines``, ``n_upper``, ``n_letters`` and ``n_ends`` (words that end a sentence).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.select(
        F.struct("*").alias("row"),
        # One pass over the text for each of these, without taking it apart.
        F.regexp_count(whole, F.lit(f"[{re.escape(SYMBOLS)}]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
        F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(whole, F.lit(r"[.!?](?![^\x20\x09-\x0D])")).cast("long").alias("n_ends"),
        whole.alias("whole"),
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = ["n_symbols", "n_letters", "n_upper", "n_ends"]
    hashed = words.select("row", *counted, "words", "lines", F.transform("words", lambda w: F.xxhash64(w)).alias("ids"))
    starts = F.sequence(F.lit(0), F.size("ids") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("ids", i + k) for k in range(WINDOW)]))
    hashed = hashed.withColumn("windows", F.when(F.size("ids") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    return hashed.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(_covered("windows")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        *counted,
    )


def _covered(windows: str) -> Column:
    """Words inside the windows whose value occurs more than once, each word counted once."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    pairs = F.zip_with(
        F.slice(placed, 1, F.size(placed) - 1),
        F.slice(placed, 2, F.size(placed) - 1),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(pairs)))
    following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(1 << 30)))
    steps = F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def votes() -> dict[str, Column]:
    """The rules by name: 1 says good, 0 says bad, NULL abstains.

    Each looks at one quality, in which most good texts are alike and one kind of bad text is not.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_letters"), F.lit(1))
    length, spelled, ends = F.col("word_chars") / words, F.col("n_letters") / F.greatest("word_chars", F.lit(1)), F.col("n_ends") / words
    return {
        "symbols": F.when(F.col("n_symbols") < 0.01 * words, 1).when(F.col("n_symbols") > 0.1 * words, 0),
        "capitals": F.when(F.col("n_upper") < 0.1 * letters, 1).when(F.col("n_upper") > 0.3 * letters, 0),
        "repetition": F.when(F.col("n_repeat_words") < 0.1 * words, 1).when(F.col("n_repeat_words") > 0.3 * words, 0),
        "lines": F.when(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), 0),
        "word_length": F.when(length.between(4, 6.5), 1).when(~length.between(3, 9), 0),
        "letters": F.when(spelled > 0.93, 1).when(spelled < 0.8, 0),
        "sentences": F.when(ends.between(0.02, 0.3), 1).when((ends < 0.005) | (ends > 0.5), 0),
    }


def estimate_accuracies(patterns: DataFrame, rules: list[str], steps: int = STEPS) -> tuple[float, dict[str, dict]]:
    """Share of good texts, and per rule the chance of each vote among good and bad texts.

    ``patterns`` has one row per combination of votes with its ``count``, so there are at most
    3 ** rules rows, however large the corpus. It starts from texts being bad if any rule says so,
    and every step reads one row of sums. How much a vote weighs is left to the estimates alone.
    """
    total = F.sum("count")
    good = F.when(F.least(*rules) == 0, 0.1).otherwise(0.9)
    for _ in range(steps):
        sums = [F.sum(good * F.col("count")).alias("good"), total.alias("all")]
        for r in rules:
            for vote in (0, 1):
                hit = F.when(F.col(r) == vote, F.col("count")).otherwise(0)
                sums += [F.sum(hit * good).alias(f"{r}_{vote}_good"), F.sum(hit).alias(f"{r}_{vote}_all")]
        row = patterns.agg(*sums).first()
        if not row["all"]:
            return 0.5, {r: {v: (0.5, 0.5) for v in (0, 1, None)} for r in rules}
        prior = (row["good"] + 1) / (row["all"] + 2)
        chances = {}
        for r in rules:
            said = {v: (row[f"{r}_{v}_good"] + 1, row[f"{r}_{v}_all"] - row[f"{r}_{v}_good"] + 1) for v in (0, 1)}
            both = row["good"] + 3, row["all"] - row["good"] + 3
            chances[r] = {v: (g / both[0], b / both[1]) for v, (g, b) in said.items()}
            chances[r][None] = tuple(1 - chances[r][0][k] - chances[r][1][k] for k in (0, 1))
        good = posterior(prior, chances)
    return prior, chances


def posterior(prior: float, chances: dict[str, dict]) -> Column:
    """Probability that a text is good given its votes and abstentions."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, said in chances.items():
        weight = {v: math.log(said[v][0] / said[v][1]) for v in said}
        odds = odds + F.when(F.col(rule) == 1, weight[1]).when(F.col(rule) == 0, weight[0]).otherwise(weight[None])
    return 1 / (1 + F.exp(-odds))


def vote_on_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", least: float = 0.5) -> DataFrame:
    """The statistics and votes of every text, ``good`` (probability) and ``kept`` (at least ``least``).

    Returns ``key`` under its own name beside them, not the texts. Empty and NULL texts get the
    votes that zero counts give. Accuracies come from all rows; no rows give no rows.
    """
    rules = votes()
    counted = text_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    # The texts are read once; what follows works on the counts.
    counted = counted.withColumn("key", F.col("row.key")).drop("row").checkpoint()
    voted = counted.withColumns(rules)
    patterns = voted.groupBy(*rules).count().checkpoint()
    prior, chances = estimate_accuracies(patterns, list(rules))
    scored = voted.withColumn("good", posterior(prior, chances))
    return scored.withColumn("kept", F.col("good") >= least).withColumnRenamed("key", key)
