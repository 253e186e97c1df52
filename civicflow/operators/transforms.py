"""Row transformations of a dataflow: added fields, filters, stamps and deduplication.

A dataset is one DataFrame whose rows carry their batch id in ``file_id``. Row-local
expressions therefore run once over all batches. Window expressions must never span
batches, so every window in an added field is partitioned by the batch id as well; this
keeps all batches in one plan with one shuffle instead of one branch per batch.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.joins import has_map
from civicflow.session import broadcast_if_small

BATCH_COLUMN = "file_id"

# A window's opening, or quoted text, which is matched first so that it is never edited.
_OVER = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<over>\bover\s*\(\s*(?P<by>partition\s+by\s+)?)""",
    re.IGNORECASE | re.DOTALL,
)


def scope_windows_to_batch(sql: str, batch_column: str = BATCH_COLUMN) -> str:
    """Rewrite every ``OVER (...)`` of an expression so it is partitioned by the batch id.

    ``count(*) OVER ()`` becomes ``count(*) OVER (PARTITION BY file_id )`` and
    ``OVER (PARTITION BY m ORDER BY t)`` becomes ``OVER (PARTITION BY file_id, m ORDER BY t)``.
    """

    def repl(m: re.Match) -> str:
        if not m["over"]:
            return m[0]
        return f"OVER (PARTITION BY `{batch_column}`, " if m["by"] else f"OVER (PARTITION BY `{batch_column}` "

    return _OVER.sub(repl, sql)


def has_window(sql: str) -> bool:
    """True when the expression text contains a window (``OVER``)."""
    return any(m["over"] for m in _OVER.finditer(sql))


# ``<aggregate> OVER (PARTITION BY ...)`` or ``OVER ()`` with nothing else in the window.
_WHOLE_PARTITION = re.compile(r"^\s*(?P<agg>.+?)\s+over\s*\(\s*(?:partition\s+by\s+(?P<parts>.+?))?\s*\)\s*$",
                              re.IGNORECASE | re.DOTALL)


def _split_top_level(text: str) -> list[str]:
    parts, depth, cur, quote = [], 0, [], None
    for ch in text:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "'\"`":
            quote = ch
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
            continue
        cur.append(ch)
    parts.append("".join(cur).strip())
    return [p for p in parts if p]


def _is_one_call(text: str) -> bool:
    """True for ``name(...)`` with nothing after its closing parenthesis."""
    if not re.match(r"\s*[a-z_]\w*\s*\(", text, re.IGNORECASE):
        return False
    depths = _depths(text.strip())
    return depths[-1] == 0 and 0 not in depths[text.strip().index("(") : -1]


def _depths(text: str) -> list[int]:
    """Depth of parentheses after each character, those in quotes not counted."""
    depths, depth, quote = [], 0, None
    for ch in text:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "'\"`":
            quote = ch
        else:
            depth += (ch == "(") - (ch == ")")
        depths.append(depth)
    return depths


def _whole_partition_aggregate(sql: str) -> tuple[str, list[str]] | None:
    """(aggregate, partition expressions) when the window covers whole partitions."""
    m = _WHOLE_PARTITION.match(sql)
    if not m or not _is_one_call(m.group("agg")):
        return None
    parts = m.group("parts")
    if parts and min(_depths(parts)) < 0:
        return None  # the last parenthesis closes another window
    if parts and re.search(r"\b(order\s+by|rows|range)\b", parts, re.IGNORECASE):
        return None
    return m.group("agg"), _split_top_level(parts) if parts else []


def _aggregate_and_join(df: DataFrame, name: str, agg: str, parts: list[str], per_batch: bool = False) -> DataFrame:
    order = df.columns if name in df.columns else [*df.columns, name]
    if not parts:
        # One value for the whole frame: a single aggregate row, added as a literal.
        total = df.agg(F.expr(agg).alias(name))
        value = total.first()[0]
        return df.withColumn(name, F.lit(value).cast(total.schema[0].dataType))
    # Plain columns serve as keys themselves: a copy of each would be shuffled with every row.
    keys = [p.strip("`") if p.strip("`") in df.columns else f"__wp{i}" for i, p in enumerate(parts)]
    keyed = df.select("*", *[F.expr(p).alias(k) for p, k in zip(parts, keys) if k not in df.columns])
    totals = keyed.groupBy(*[keyed[f"`{k}`"].alias(f"__wp{i}_t") for i, k in enumerate(keys)]).agg(F.expr(agg).alias(name))
    if per_batch:
        # One row per batch: without a broadcast, every row would be shuffled to meet it.
        totals = broadcast_if_small(totals)
    joined = keyed.join(totals, [keyed[f"`{k}`"].eqNullSafe(totals[f"__wp{i}_t"]) for i, k in enumerate(keys)], "left")
    return joined.select(*[totals[name] if c == name else keyed[c] for c in order])


def add_fields(
    df: DataFrame,
    fields: Iterable[Mapping[str, str]] | None,
    batch_column: str | None = BATCH_COLUMN,
) -> DataFrame:
    """Add or replace columns from SQL expressions, in order.

    Each field sees the columns produced by the earlier ones, including replaced ones. When
    ``batch_column`` is present in ``df``, window expressions are evaluated within each
    batch only. An aggregate over whole window partitions (``OVER ()`` or ``OVER (PARTITION
    BY ...)`` without ORDER BY or frame) is computed as a grouped aggregation joined back on
    the partition values, NULL matching NULL: a window would hold each partition, possibly a
    whole delivery, in one task. No fields returns ``df`` unchanged.
    """
    out = df
    for field in fields or []:
        sql = field["expression"]
        scoped = batch_column and batch_column in out.columns
        if has_window(sql):
            whole = _whole_partition_aggregate(sql)
            if whole is not None:
                agg, parts = whole
                if scoped:
                    parts = [f"`{batch_column}`", *parts]
                out = _aggregate_and_join(out, field["name"], agg, parts, per_batch=bool(scoped) and len(parts) == 1)
                continue
            if scoped:
                sql = scope_windows_to_batch(sql, batch_column)
        out = out.withColumn(field["name"], F.expr(sql))
    return out


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep the rows for which the predicate is TRUE (NULL drops the row)."""
    if predicate is None:
        raise ValueError("a filter needs a predicate")
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


JOIN_KINDS = ("inner", "left")


def join_dataset(df: DataFrame, other: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Add the columns of ``other`` to the rows with equal ``on`` columns; NULL matches nothing.

    Columns that both sides have beside those of ``on`` keep the values of ``df``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys, *[c for c in other.columns if c not in df.columns]), keys, how).select(
        *df.columns, *[c for c in other.columns if c not in df.columns]
    )


def aggregate_rows(df: DataFrame, by: Sequence[str], fields: Iterable[Mapping[str, str]]) -> DataFrame:
    """One row per combination of ``by`` values, NULL being one, with the aggregates of ``fields``."""
    return df.groupBy(*by).agg(*[F.expr(f["expression"]).alias(f["name"]) for f in fields])


def stamp_load(
    df: DataFrame,
    domain: str = "demography",
    run_date: dt.date | str | None = None,
    period: str | Column | None = None,
) -> DataFrame:
    """Add the constant ``domain`` label, ``load_date`` and optionally the period as ``year``.

    ``run_date`` pins the load date (the same on every row of one run); without it the
    session's ``current_date()`` is used.
    """
    load_date = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    out = df.withColumn("domain", F.lit(domain)).withColumn("load_date", load_date)
    if period is not None:
        p = F.col(period) if isinstance(period, str) else period
        out = out.withColumn("year", p.cast("string"))
    return out


def select_slice(
    df: DataFrame, category: str, value: str, keys: Sequence[str], measure: str, alias: str
) -> DataFrame:
    """Rows of one category (exact text), keeping the keys and renaming the measure."""
    return df.where(F.col(category) == value).select(*keys, F.col(measure).alias(alias))


def row_version(df: DataFrame, order_by: Sequence[str | Column] = ()) -> list[str | Column]:
    """The columns that order the rows of a key: ``order_by``, or else ``_metadata`` where rows have it."""
    return list(order_by) or [c for c in df.columns if c == "_metadata"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep one row per key: the one with the greatest version.

    The version is that of :func:`row_version`. NULL keys group together and NULL versions sort
    last. Remaining ties are broken on the other columns, descending (maps by their JSON text), so
    the result repeats. Implemented as one aggregation with a
    ``max`` over a struct, which combines partially before the shuffle: a key holding a
    third of all rows is reduced on the map side instead of sorted in one task.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in row_version(df, order_by)]
    rest = [c for c in df.columns if c not in keys]
    maps = {c for c in rest if has_map(df.schema[c].dataType)}
    packed = F.struct(
        *[c.alias(f"__v{i}") for i, c in enumerate(order_cols)],
        *[F.to_json(F.struct(c)).alias(c) if c in maps else F.col(c) for c in rest],
    )
    winner = F.max_by(F.struct(*rest), packed) if maps else F.max(packed)
    best = df.groupBy(*keys).agg(winner.alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)
