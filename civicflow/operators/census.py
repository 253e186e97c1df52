"""From delivered text rows to clean population counts.

``standardize_rows`` types every delivered line; ``effective_counts`` picks, for each period,
municipality and sex, the count of the latest delivery that holds a valid row for it. Most
statistics start from the effective counts.

Scale: the only joins here are with the file manifest, which is small by nature and
broadcast after a size check. The choice of the winning delivery is one hash aggregation
keyed on (period, cod_ine, sexo) over a single numeric value that packs the file's arrival
rank with the count, so partial aggregation runs before the shuffle and a hot province does
not put its rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import (
    SEX_LABELS,
    TOTAL_LABEL,
    code_prefix,
    is_nine_digit_code,
    name_after_code,
    parse_count,
    standard_sex,
)
from civicflow.session import broadcast_if_small

STANDARDIZED_COLUMNS = ["source_file", "period", "prov_code", "cod_ine", "nombre", "sexo", "persons"]
EFFECTIVE_COLUMNS = ["period", "prov_code", "cod_ine", "sexo", "persons", "source_file"]


def manifest(files: DataFrame) -> DataFrame:
    """The delivery manifest with typed period, ready to join by file name."""
    m = files.select(
        F.col("file_name"),
        F.col("period").cast("int").alias("period"),
        "revision",
        "received_at",
    )
    return broadcast_if_small(m)


def standardized(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``standardize_rows`` plus the manifest's received_at and revision of each row's file."""
    m = manifest(files)
    joined = rows.join(m, rows["source_file"] == m["file_name"], "left")
    return joined.select(
        "source_file",
        "period",
        code_prefix("provincia").alias("prov_code"),
        code_prefix("municipio").alias("cod_ine"),
        name_after_code("municipio").alias("nombre"),
        standard_sex("sexo").alias("sexo"),
        parse_count("total").alias("persons"),
        "received_at",
        "revision",
    )


def standardize_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows: period, province and municipality codes, normalised name, sex label, count.

    One output row per delivered row, repeats kept. NULL inputs give NULL outputs.
    """
    return standardized(rows, files).select(*STANDARDIZED_COLUMNS)


def is_valid_row() -> Column:
    """True for rows usable as counts: nine-digit code, known sex label and a parsed count."""
    return is_nine_digit_code("cod_ine") & F.col("sexo").isNotNull() & F.col("persons").isNotNull()


def valid_rows(std: DataFrame) -> DataFrame:
    """The rows usable as counts; see :func:`is_valid_row`."""
    return std.where(is_valid_row())


# Packs (file arrival rank, count) into one decimal so the winning delivery is chosen by a
# plain numeric max, which Spark runs as a hash aggregation; counts are below 10^19.
_RANK_SCALE = Decimal(10**19)


def ranked_manifest(files: DataFrame) -> DataFrame:
    """The manifest with each file's arrival rank (received_at, then file name).

    The manifest lists one row per delivered file, so a window over all of it is one small
    task; the result is broadcast after a size check.
    """
    w = Window.orderBy(F.col("received_at").asc_nulls_first(), "file_name")
    ranked = files.select(
        "file_name",
        F.col("period").cast("int").alias("period"),
        "revision",
        "received_at",
        F.row_number().over(w).alias("file_rank"),
    )
    return broadcast_if_small(ranked)


def effective_counts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The clean count per (period, cod_ine, sexo).

    Among the files of the period holding a valid row for the key, the one received last
    (file name breaking ties) wins, and its largest value is taken. Corrected later
    deliveries therefore replace earlier counts only for the keys they contain.
    """
    m = ranked_manifest(files)
    typed = rows.join(m, rows["source_file"] == m["file_name"], "left").select(
        "period",
        "file_rank",
        code_prefix("municipio").alias("cod_ine"),
        standard_sex("sexo").alias("sexo"),
        parse_count("total").alias("persons"),
    )
    valid = valid_rows(typed)
    # Fixed-width keys: a valid code is nine ASCII digits and the sex is one of three
    # labels, so the aggregation hashes two numbers instead of two strings.
    sex_code = F.array_position(F.array(*[F.lit(x) for x in SEX_LABELS]), F.col("sexo")).cast("tinyint")
    packed = (F.col("file_rank").cast("decimal(38,0)") * F.lit(_RANK_SCALE) + F.col("persons")).cast("decimal(38,0)")
    best = valid.groupBy(
        "period", F.col("cod_ine").cast("bigint").alias("code"), sex_code.alias("sex")
    ).agg(F.max(packed).alias("w"))
    decoded = best.select(
        "period",
        F.lpad(F.col("code").cast("string"), 9, "0").alias("cod_ine"),
        F.element_at(F.array(*[F.lit(x) for x in SEX_LABELS]), F.col("sex").cast("int")).alias("sexo"),
        F.floor(F.col("w") / F.lit(_RANK_SCALE)).cast("int").alias("file_rank"),
        (F.col("w") % F.lit(_RANK_SCALE)).cast("bigint").alias("persons"),
    )
    names = m.select("file_rank", F.col("file_name").alias("source_file"))
    return decoded.join(names, "file_rank").select(
        "period",
        F.substring("cod_ine", 1, 2).alias("prov_code"),
        "cod_ine",
        "sexo",
        "persons",
        "source_file",
    )


def population(effective: DataFrame, period: int | None = None) -> DataFrame:
    """Total population ('Ambos sexos') per period and municipality, optionally one period."""
    p = effective.where(F.col("sexo") == TOTAL_LABEL)
    if period is not None:
        p = p.where(F.col("period") == period)
    return p.select("period", "prov_code", "cod_ine", F.col("persons").alias("population"))


def sexes_wide(effective: DataFrame) -> DataFrame:
    """One row per (period, cod_ine) with its total, men and women counts side by side.

    A conditional aggregation rather than a pivot: the labels are fixed, so no extra job is
    needed to discover them, and the aggregation combines partially before the shuffle.
    """
    def pick(label: str) -> F.Column:
        return F.max(F.when(F.col("sexo") == label, F.col("persons")))

    return effective.groupBy("period", "cod_ine").agg(
        pick("Ambos sexos").alias("ambos"),
        pick("Hombres").alias("hombres"),
        pick("Mujeres").alias("mujeres"),
    )
