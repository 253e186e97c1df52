"""Parsing of delivered text columns into typed values.

All functions return Spark ``Column`` expressions built from built-in functions, so they run
inside whole-stage code generation. The exceptions are :func:`nfc` and
:func:`fold_accents`, Unicode normalisation, which Spark SQL does not offer; they are Arrow-batched
pandas UDFs that return ASCII text untouched without calling into :mod:`unicodedata`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The three standard sex labels of the delivered files: the total, men and women.
SEX_LABELS = ("Ambos sexos", "Hombres", "Mujeres")
TOTAL_LABEL, MEN_LABEL, WOMEN_LABEL = SEX_LABELS

# A count written with digits only, or with dots grouping thousands (files before 2003).
_PLAIN_DIGITS = r"^[0-9]+\z"
_DOTTED_THOUSANDS = r"^[0-9]{1,3}(\.[0-9]{3})+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(total: str | Column) -> Column:
    """Delivered count text to BIGINT, NULL when malformed.

    Surrounding spaces are ignored. Digits only (leading zeros allowed) give that integer;
    one to three digits followed by groups of a dot and three digits are read as thousands
    separators (``16.932`` is 16932). Anything else, NULL included, gives NULL.
    """
    t = F.trim(_col(total))
    return (
        F.when(t.rlike(_PLAIN_DIGITS), t.try_cast("bigint"))
        .when(t.rlike(_DOTTED_THOUSANDS), F.regexp_replace(t, r"\.", "").try_cast("bigint"))
    )


def parse_decimal(total: str | Column) -> Column:
    """Count text to DOUBLE as a plain decimal number: ``.`` is the decimal point.

    This is how the standard checks read totals (``16.932`` is 16.932). Surrounding spaces
    are ignored; malformed text such as ``..``, ``-`` or ``1.234.567`` gives NULL instead of
    failing under ANSI mode.
    """
    t = F.trim(_col(total))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), t.try_cast("double"))


def standard_sex(sexo: str | Column) -> Column:
    """Map a delivered sex label to its standard spelling, ignoring case and surrounding spaces.

    Returns NULL for anything that is not one of :data:`SEX_LABELS` (``Total`` included).
    """
    s = F.lower(F.trim(_col(sexo)))
    out = None
    for label in SEX_LABELS:
        out = (F.when if out is None else out.when)(s == label.lower(), F.lit(label))
    return out


def code_prefix(text: str | Column) -> Column:
    """The text before its first space (the whole text when it has none)."""
    return F.substring_index(_col(text), " ", 1)


def name_after_code(text: str | Column) -> Column:
    """The text after its first space: trimmed, runs of spaces collapsed, NFC; NULL if empty."""
    t = _col(text)
    pos = F.instr(t, " ")
    rest = F.when(pos > 0, t.substr(pos + 1, F.lit(1 << 30)))
    cleaned = F.regexp_replace(F.trim(rest), " {2,}", " ")
    return F.nullif(nfc(cleaned), F.lit(""))


def is_nine_digit_code(code: str | Column) -> Column:
    """True when the municipality code is exactly nine ASCII digits."""
    return F.coalesce(_col(code).rlike(r"^[0-9]{9}\z"), F.lit(False))


def file_id_of(file_name: str | Column) -> Column:
    """Batch id of a delivered file: its name without the last extension.

    ``poblacion2024.csv`` gives ``poblacion2024`` and ``poblacion2020 (1).csv`` gives
    ``poblacion2020 (1)``; a name without a dot is returned whole.
    """
    f = _col(file_name)
    return F.regexp_replace(f, r"\.[^./]*$", "")


def fold_accents(text: str | Column) -> Column:
    """The text without its accents: combining marks go after canonical decomposition (``ñ`` gives ``n``)."""

    def fold(values: pd.Series) -> pd.Series:
        def one(v: str) -> str:
            return v if v.isascii() else "".join(c for c in unicodedata.normalize("NFD", v) if unicodedata.category(c)[0] != "M")

        return values.map(one, na_action="ignore")

    return pandas_udf(fold, "string")(_col(text))


def _make_nfc_udf():
    # Built inside a function so the UDF is standard to Python workers by value and does
    # not require this package to be installed on every executor.
    def normalize_series(values: pd.Series) -> pd.Series:
        def one(v: str) -> str:
            return v if v.isascii() else unicodedata.normalize("NFC", v)

        return values.map(one, na_action="ignore")

    return pandas_udf(normalize_series, "string")


_nfc_udf = None


def nfc(text: str | Column) -> Column:
    """Unicode NFC normalisation, so decomposed and composed accents compare equal.

    Spark SQL has no normalisation function, so this is an Arrow-batched pandas UDF; ASCII
    values are returned without calling into :mod:`unicodedata`.
    """
    global _nfc_udf
    if _nfc_udf is None:
        _nfc_udf = _make_nfc_udf()
    t = _col(text)
    # Text made only of Latin-1 characters is already NFC: none of them is a combining mark
    # or changes under normalisation. Only other values cross to Python; the rest travel as
    # NULLs, which cost a bit each in the Arrow batch.
    needs = t.rlike(r"[^\x{0}-\x{FF}]")
    return F.coalesce(_nfc_udf(F.when(needs, t)), t)
