"""Data checks between snapshots and within one snapshot.

Joins on composite text keys never match NULL parts; such rows get a spread sentinel key
(see :mod:`civicflow.operators.joins`) so they cannot pile up in one shuffle partition.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import MEN_LABEL, TOTAL_LABEL, WOMEN_LABEL, parse_decimal
from civicflow.operators.joins import join_never_null

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("provincia", "municipio", "sexo", "total")


def align_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str = "total",
    old_name: str = "total_old", new_name: str = "total_new",
) -> DataFrame:
    """Full outer join of two snapshots on the keys, keys coalesced, measures side by side.

    Repeated keys multiply; keys with a NULL part never match and appear unmatched.
    """
    keys = list(keys)
    o = old.select(*keys, F.col(measure).alias(old_name))
    n = new.select(*keys, F.col(measure).alias(new_name))
    return join_never_null(o, n, keys, "full_outer").select(*keys, old_name, new_name)


def snapshot_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str = "total",
    old_name: str = "total_old", new_name: str = "total_new", default: object = "0",
) -> DataFrame:
    """Keys whose measure differs between two snapshots, missing or NULL taken as ``default``.

    Values compare in the measure's own type (text compares as text, so ``007`` differs
    from ``7``); apply a numeric parse first for a numeric comparison.
    """
    a = align_snapshots(old, new, keys, measure, old_name, new_name)
    typ = a.schema[old_name].dataType
    d = F.lit(default).cast(typ)
    a = a.withColumn(old_name, F.coalesce(F.col(old_name), d)).withColumn(new_name, F.coalesce(F.col(new_name), d))
    return a.where(F.col(old_name) != F.col(new_name))


def attach_parts(
    df: DataFrame, keys: Sequence[str], category: str, measure: str,
    total: str = TOTAL_LABEL, parts: Sequence[tuple[str, str]] = ((MEN_LABEL, "hombres"), (WOMEN_LABEL, "mujeres")),
    total_name: str = "total_ambos",
) -> DataFrame:
    """Put each part's rows beside its total row by left joins on the keys.

    Every total row is joined to every row of each part; a total without a part keeps
    NULL there, and keys without a total row are absent.
    """
    keys = list(keys)
    out = df.where(F.col(category) == total).select(*keys, F.col(measure).alias(total_name))
    for label, name in parts:
        part = df.where(F.col(category) == label).select(*keys, F.col(measure).alias(name))
        out = join_never_null(out, part, keys, "left")
    return out


def reconcile_totals(
    df: DataFrame, keys: Sequence[str] = ("provincia", "municipio"), category: str = "sexo",
    measure: str = "total", tolerance: float | None = None, include_incomplete: bool = False,
) -> DataFrame:
    """Keys whose stated total differs from the sum of its parts (men plus women).

    Totals are read as decimal numbers (``.`` as decimal point, malformed text NULL). A
    NULL in the total or a part hides the row, so the joins can be inner joins. With
    ``include_incomplete``, totals lacking a part (or with an unreadable one) are returned
    too, with NULL there. With ``tolerance``, differences up to that amount pass.
    """
    keys = list(keys)
    num = df.select(*keys, category, parse_decimal(measure).alias("__v"))
    tot = num.where(F.col(category) == TOTAL_LABEL).select(*keys, F.col("__v").alias("Total_Ambos_Sexos"))
    men = num.where(F.col(category) == MEN_LABEL).select(*keys, F.col("__v").alias("Hombres"))
    women = num.where(F.col(category) == WOMEN_LABEL).select(*keys, F.col("__v").alias("Mujeres"))
    if include_incomplete:
        j = join_never_null(join_never_null(tot, men, keys, "left"), women, keys, "left")
    else:
        j = tot.join(men, keys).join(women, keys)
    j = j.withColumn("Ambos_sexos", F.col("Hombres") + F.col("Mujeres"))
    diff = F.abs(F.col("Ambos_sexos") - F.col("Total_Ambos_Sexos"))
    cond = F.col("Ambos_sexos") != F.col("Total_Ambos_Sexos") if tolerance is None else diff > tolerance
    if include_incomplete:
        cond = F.coalesce(cond, F.lit(True))
    return j.where(cond).select(*keys, "Total_Ambos_Sexos", "Hombres", "Mujeres", "Ambos_sexos")


class CheckFailed(AssertionError):
    """Raised by :func:`check_summary` when a check's row count breaks its expectation."""


def check_summary(
    check: DataFrame, order_by: Sequence[str], n: int = 20, expect: str | None = None,
    name: str = "check",
) -> DataFrame:
    """Count a check's rows and return its first ``n`` rows in a repeatable order.

    The count is computed once (one aggregation job) and put on every sampled row as
    ``check_rows``; the sample is a distributed top-n. ``expect`` may be ``"empty"`` or
    ``"nonempty"`` to fail the job when the count breaks it.
    """
    rows = check.count()
    log.info("%s: %d rows", name, rows)
    if expect == "empty" and rows > 0:
        raise CheckFailed(f"{name}: expected no rows, found {rows}")
    if expect == "nonempty" and rows == 0:
        raise CheckFailed(f"{name}: expected rows, found none")
    order = [F.asc_nulls_first(c) for c in order_by]
    top = check.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), *check.columns, F.lit(rows).cast("bigint").alias("check_rows")
    )


def require_columns(columns: F.Column, required: Sequence[str] = REQUIRED_COLUMNS) -> list[F.Column]:
    """Header checks of an ``array<string>`` of column names: missing, extra, order and ok."""
    req = F.array(*[F.lit(c) for c in required])
    missing = F.array_sort(F.array_except(req, columns))
    extra = F.array_sort(F.array_except(columns, req))
    return [
        missing.alias("missing"),
        extra.alias("extra"),
        (columns == req).alias("same_order"),
        (F.size(missing) == 0).alias("ok"),
    ]


def missing_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required column names absent from a DataFrame (case-sensitive)."""
    return [c for c in required if c not in df.columns]
