"""Population statistics over the effective counts.

Every function takes DataFrames and returns a DataFrame; nothing is collected except the
period list of the delivery manifest, which is small by nature.

Scale notes:
* Per-province rankings never sort a whole province in one task. Ranks are computed over
  the distinct population values of a province (with their multiplicity), and top-k
  selections use ``row_number() <= k``, which Spark turns into a per-partition group limit
  before the shuffle.
* Per-municipality windows (streaks, name versions) are bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import MEN_LABEL, TOTAL_LABEL, WOMEN_LABEL
from civicflow.operators.census import population, sexes_wide
from civicflow.session import broadcast_if_small

# Published size bands of municipal population: (label, lower bound, upper bound), bounds
# inclusive, the last band open.
SIZE_BANDS = [
    ("0-100", 0, 100),
    ("101-500", 101, 500),
    ("501-1000", 501, 1000),
    ("1001-2000", 1001, 2000),
    ("2001-5000", 2001, 5000),
    ("5001-10000", 5001, 10000),
    ("10001-20000", 10001, 20000),
    ("20001-50000", 20001, 50000),
    ("50001-100000", 50001, 100000),
    ("100001-500000", 100001, 500000),
    ("500001+", 500001, None),
]


def _safe_ratio(num, den) -> F.Column:
    return F.when(den != 0, num / den)


def period_sequence(files: DataFrame) -> DataFrame:
    """Distinct delivered periods with their position (1, 2, ...) and the period before.

    The manifest lists a few dozen periods, so a global window is cheap here; the result is
    broadcast to the joins that use it.
    """
    periods = files.select(F.col("period").cast("int").alias("period")).where("period IS NOT NULL").distinct()
    w = Window.orderBy("period")
    seq = periods.select(
        "period",
        F.row_number().over(w).alias("period_idx"),
        F.lag("period").over(w).alias("previous_period"),
    )
    return broadcast_if_small(seq)


def period_list(files: DataFrame) -> list[int]:
    """The delivered periods in ascending order (read from the manifest)."""
    rows = files.select(F.col("period").cast("int").alias("p")).where("p IS NOT NULL").distinct().collect()
    return sorted(r.p for r in rows)


def _sex_sums(df: DataFrame) -> list[F.Column]:
    def total_of(label: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("sexo") == label, F.col("persons"))), F.lit(0)).cast("bigint")

    return [
        F.count(F.when(F.col("sexo") == TOTAL_LABEL, True)).alias("municipalities"),
        total_of(TOTAL_LABEL).alias("population"),
        total_of(MEN_LABEL).alias("hombres"),
        total_of(WOMEN_LABEL).alias("mujeres"),
    ]


def province_totals_by_period(effective: DataFrame, provinces: DataFrame) -> DataFrame:
    """Population, men, women and municipalities counted per province and period.

    ``municipalities`` counts the codes with a total row; the key of the effective counts is
    unique, so a conditional count equals a distinct count without the extra shuffle.
    """
    totals = effective.groupBy("period", "prov_code").agg(*_sex_sums(effective))
    names = broadcast_if_small(provinces.select("prov_code", F.col("nombre").alias("provincia")))
    return totals.join(names, "prov_code", "left").select(
        "period", "prov_code", "provincia", "municipalities", "population", "hombres", "mujeres"
    )


def national_totals_by_period(effective: DataFrame) -> DataFrame:
    """Population, men, women and reporting municipalities of the whole country per period."""
    return effective.groupBy("period").agg(*_sex_sums(effective))


def regional_rollup_by_period(effective: DataFrame, provinces: DataFrame) -> DataFrame:
    """Population per period at province, region and country level in one result.

    Province totals are aggregated first (one row per period and province), then rolled up
    with grouping sets; a code belongs to exactly one province, so summing distinct counts
    of provinces gives the distinct count of the region.
    """
    pop = population(effective)
    per_prov = pop.groupBy("period", "prov_code").agg(
        F.count("*").alias("municipalities"), F.sum("population").alias("population")
    )
    regions = broadcast_if_small(provinces.select("prov_code", "comunidad"))
    per_prov = per_prov.join(regions, "prov_code", "left")
    rolled = per_prov.groupingSets(
        [["period", "comunidad", "prov_code"], ["period", "comunidad"], ["period"]],
        "period",
        "comunidad",
        "prov_code",
    ).agg(
        F.sum("municipalities").cast("bigint").alias("municipalities"),
        F.sum("population").cast("bigint").alias("population"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "province").when(F.col("gid") == 1, "region").otherwise("country")
    return rolled.select(
        "period", level.alias("level"), "comunidad", "prov_code", "municipalities", "population"
    )


def with_previous_population(effective: DataFrame, files: DataFrame) -> DataFrame:
    """Population per municipality and period with the population of the delivered period
    just before (NULL when the municipality has no count then).

    A ``lag`` over each municipality's periods: a window per code holds at most one row per
    delivered period, so it is small whatever the data size, and the effective counts are
    computed once instead of once per side of a self-join.
    """
    pop = population(effective).select("period", "cod_ine", "prov_code", "population")
    seq = period_sequence(files).select("period", "period_idx", "previous_period")
    pos = pop.join(seq, "period")
    w = Window.partitionBy("cod_ine").orderBy("period_idx")
    consecutive = F.lag("period_idx").over(w) == F.col("period_idx") - 1
    return pos.select(
        "*",
        F.when(consecutive, F.lag("population").over(w)).alias("previous_population"),
    )


def year_over_year_change(effective: DataFrame, files: DataFrame) -> DataFrame:
    """Change in population from the previous delivered period to each period."""
    joined = with_previous_population(effective, files).where(F.col("previous_population").isNotNull())
    change = F.col("population") - F.col("previous_population")
    return joined.select(
        "period",
        "cod_ine",
        "previous_period",
        "population",
        "previous_population",
        change.alias("change"),
        _safe_ratio(change.cast("double"), F.col("previous_population")).alias("change_pct"),
    )


def flag_population_jumps(
    changes: DataFrame, min_change: int = 100, max_relative: float = 0.5
) -> DataFrame:
    """Changes of at least ``min_change`` people that are relatively implausible.

    Flagged when the previous population was 0 or the relative change exceeds
    ``max_relative`` in absolute value.
    """
    flagged = changes.where(
        (F.abs("change") >= min_change)
        & ((F.col("previous_population") == 0) | (F.abs("change_pct") > max_relative))
    )
    return flagged.select("period", "cod_ine", "previous_population", "population", "change", "change_pct")


def population_rank_within_province(effective: DataFrame, period: int) -> DataFrame:
    """Competition rank of each municipality's population within its province, and its share.

    The window runs over the distinct population values of a province with their counts,
    so even a province holding a third of all municipalities ranks in a small task.
    """
    pop = population(effective, period)
    values = pop.groupBy("prov_code", "population").agg(F.count("*").alias("n"))
    higher = Window.partitionBy("prov_code").orderBy(F.desc("population")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = values.select(
        "prov_code",
        "population",
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    totals = pop.groupBy("prov_code").agg(F.sum("population").alias("prov_total"))
    return (
        pop.join(ranks, ["prov_code", "population"])
        .join(totals, "prov_code")
        .select(
            "prov_code",
            "cod_ine",
            "population",
            "rank",
            _safe_ratio(F.col("population").cast("double"), F.col("prov_total")).alias("share"),
        )
    )


def top_growing_municipalities(
    effective: DataFrame, start: int, end: int, k: int = 10
) -> DataFrame:
    """The ``k`` municipalities of each province with the largest growth from start to end."""
    a = population(effective, start).select("cod_ine", "prov_code", F.col("population").alias("pop_start"))
    b = population(effective, end).select("cod_ine", F.col("population").alias("pop_end"))
    cand = a.join(b, "cod_ine").withColumn("growth", F.col("pop_end") - F.col("pop_start"))
    w = Window.partitionBy("prov_code").orderBy(F.desc("growth"), F.asc("cod_ine"))
    top = cand.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select(
        "prov_code",
        F.col("position").cast("int").alias("position"),
        "cod_ine",
        F.col("pop_start").alias(f"pop_{start}"),
        F.col("pop_end").alias(f"pop_{end}"),
        "growth",
    )


def depopulation_streaks(effective: DataFrame, files: DataFrame) -> DataFrame:
    """Longest run of consecutive falling periods per municipality.

    A period falls when the municipality has a population in it and in the delivered period
    just before, and the earlier one is strictly larger. Runs are found by the classic
    gaps-and-islands trick on the period position.
    """
    steps = with_previous_population(effective, files)
    falls = steps.where(F.col("previous_population") > F.col("population"))
    w = Window.partitionBy("cod_ine").orderBy("period_idx")
    islands = falls.withColumn("island", F.col("period_idx") - F.row_number().over(w))
    runs = islands.groupBy("cod_ine", "island").agg(
        F.count("*").alias("length"), F.max(F.struct("period_idx", "period")).alias("last")
    )
    per_code = runs.groupBy("cod_ine").agg(
        F.max(F.struct("length", F.col("last.period_idx").alias("idx"), F.col("last.period").alias("period"))).alias("best"),
        F.sum("length").alias("falls"),
    )
    return per_code.select(
        "cod_ine",
        F.col("best.length").cast("int").alias("longest"),
        F.col("best.period").cast("int").alias("streak_end"),
        F.col("falls").cast("int").alias("falls"),
    )


def sex_ratio_by_municipality(effective: DataFrame, period: int) -> DataFrame:
    """Men per hundred women in each municipality reporting both, NULL when women is 0."""
    wide = sexes_wide(effective.where(F.col("period") == period))
    both = wide.where(F.col("hombres").isNotNull() & F.col("mujeres").isNotNull())
    return both.select(
        "cod_ine",
        "hombres",
        "mujeres",
        _safe_ratio(F.col("hombres") * 100.0, F.col("mujeres")).alias("ratio"),
    )


def women_share_by_province(effective: DataFrame) -> DataFrame:
    """Share of women per province and period over municipalities reporting both sexes."""
    wide = sexes_wide(effective).where(F.col("hombres").isNotNull() & F.col("mujeres").isNotNull())
    wide = wide.withColumn("prov_code", F.substring("cod_ine", 1, 2))
    agg = wide.groupBy("period", "prov_code").agg(
        F.sum("hombres").cast("bigint").alias("hombres"), F.sum("mujeres").cast("bigint").alias("mujeres")
    )
    return agg.select(
        "period",
        "prov_code",
        "hombres",
        "mujeres",
        _safe_ratio(F.col("mujeres").cast("double"), F.col("hombres") + F.col("mujeres")).alias("share"),
    )


def population_wide_by_period(effective: DataFrame, periods: list[int]) -> DataFrame:
    """One row per municipality with one ``p<year>`` population column per period.

    A conditional aggregation over the given period list: unlike ``pivot`` without values
    it needs no job to discover the columns, and it aggregates partially before the shuffle.
    """
    pop = population(effective)
    cols = [F.max(F.when(F.col("period") == p, F.col("population"))).alias(f"p{p}") for p in periods]
    return pop.groupBy("cod_ine", "prov_code").agg(*cols)


def size_band(pop_col: F.Column) -> F.Column:
    """Label of the published size band holding the population."""
    expr = None
    for label, lo, hi in SIZE_BANDS:
        cond = pop_col >= lo if hi is None else pop_col.between(lo, hi)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def municipality_size_bands(effective: DataFrame) -> DataFrame:
    """Municipalities and people per population size band and period."""
    pop = population(effective).withColumn("band", size_band(F.col("population")))
    return pop.where(F.col("band").isNotNull()).groupBy("period", "band").agg(
        F.count("*").alias("municipalities"), F.sum("population").cast("bigint").alias("population")
    )


def province_concentration_share(effective: DataFrame, period: int, k: int = 5) -> DataFrame:
    """Share of a province's population in its largest municipality and in its ``k`` largest."""
    pop = population(effective, period)
    w = Window.partitionBy("prov_code").orderBy(F.desc("population"), F.asc("cod_ine"))
    top = pop.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    tops = top.groupBy("prov_code").agg(
        F.max(F.when(F.col("pos") == 1, F.col("cod_ine"))).alias("largest"),
        F.max(F.when(F.col("pos") == 1, F.col("population"))).alias("top1"),
        F.sum("population").alias("topk"),
    )
    totals = pop.groupBy("prov_code").agg(F.sum("population").cast("bigint").alias("population"))
    return totals.join(tops, "prov_code").select(
        "prov_code",
        "population",
        "largest",
        _safe_ratio(F.col("top1").cast("double"), F.col("population")).alias("top1_share"),
        _safe_ratio(F.col("topk").cast("double"), F.col("population")).alias(f"top{k}_share"),
    )


def population_density(effective: DataFrame, register: DataFrame, period: int) -> DataFrame:
    """Inhabitants per square kilometre of registered municipalities with a known area."""
    pop = population(effective, period).select("cod_ine", "population")
    reg = register.where(F.col("superficie_km2") > 0).select("cod_ine", "nombre", "superficie_km2")
    return pop.join(reg, "cod_ine").select(
        "cod_ine",
        "nombre",
        "population",
        "superficie_km2",
        (F.col("population") / F.col("superficie_km2")).alias("density"),
    )


def impute_missing_parts(effective: DataFrame) -> DataFrame:
    """Complete the (total, men, women) triple where exactly one value is missing.

    The missing value is derived from the other two when the result is not negative.
    Delivered values are returned unchanged with ``derived`` false.
    """
    wide = sexes_wide(effective)
    nulls = (
        F.col("ambos").isNull().cast("int") + F.col("hombres").isNull().cast("int") + F.col("mujeres").isNull().cast("int")
    )
    derived = wide.where(nulls == 1).select(
        "period",
        "cod_ine",
        F.when(F.col("ambos").isNull(), F.lit(TOTAL_LABEL))
        .when(F.col("hombres").isNull(), F.lit(MEN_LABEL))
        .otherwise(F.lit(WOMEN_LABEL))
        .alias("sexo"),
        F.when(F.col("ambos").isNull(), F.col("hombres") + F.col("mujeres"))
        .when(F.col("hombres").isNull(), F.col("ambos") - F.col("mujeres"))
        .otherwise(F.col("ambos") - F.col("hombres"))
        .alias("persons"),
    ).where(F.col("persons") >= 0)
    kept = effective.select("period", "cod_ine", "sexo", "persons", F.lit(False).alias("derived"))
    return kept.unionByName(derived.withColumn("derived", F.lit(True)))


def reconcile_all_periods(effective: DataFrame) -> DataFrame:
    """Every (period, municipality) whose total is missing, lacks a part or differs from the parts."""
    wide = sexes_wide(effective)
    status = (
        F.when(F.col("ambos").isNull(), "missing_total")
        .when(F.col("hombres").isNull() | F.col("mujeres").isNull(), "missing_part")
        .when(F.col("hombres") + F.col("mujeres") != F.col("ambos"), "mismatch")
    )
    return wide.select("period", "cod_ine", "ambos", "hombres", "mujeres", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def snapshot_diff_by_code(effective: DataFrame, start: int, end: int) -> DataFrame:
    """Counts per (cod_ine, sexo) that differ between two periods, absent counting as 0."""
    a = effective.where(F.col("period") == start).select("cod_ine", "sexo", F.col("persons").alias("a"))
    b = effective.where(F.col("period") == end).select("cod_ine", "sexo", F.col("persons").alias("b"))
    j = a.join(b, ["cod_ine", "sexo"], "full_outer")
    pa, pb = F.coalesce("a", F.lit(0)), F.coalesce("b", F.lit(0))
    return j.where(pa != pb).select(
        "cod_ine",
        "sexo",
        pa.alias(f"persons_{start}"),
        pb.alias(f"persons_{end}"),
        (pb - pa).alias("change"),
    )


def forecast_next_period(
    effective: DataFrame, first: int, last: int, target: int, min_points: int = 5
) -> DataFrame:
    """Straight-line least-squares forecast of each municipality's population.

    The fit uses the periods ``first``..``last`` present for the code; periods are centred
    before summing so the normal equations stay well conditioned. One aggregation per code,
    combined partially before the shuffle.
    """
    centre = (first + last) / 2.0
    pop = population(effective).where(F.col("period").between(first, last))
    x = F.col("period") - F.lit(centre)
    y = F.col("population").cast("double")
    s = pop.groupBy("cod_ine").agg(
        F.count("*").alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    ).where(F.col("n") >= min_points)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    intercept = (sy - slope * sx) / n
    fc = intercept + slope * F.lit(target - centre)
    return s.select(
        "cod_ine",
        F.col("n").cast("int").alias("points"),
        slope.alias("slope"),
        F.greatest(fc, F.lit(0.0)).alias(f"forecast_{target}"),
    )


def approx_distinct_municipalities(std: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipality codes per period and province.

    Fixed memory per group and partial aggregation, so a hot province costs no more than
    any other. ``rsd`` is the target relative standard deviation.
    """
    from civicflow.functions.parsing import is_nine_digit_code

    ok = std.where(is_nine_digit_code("cod_ine"))
    return ok.groupBy("period", "prov_code").agg(
        F.approx_count_distinct("cod_ine", rsd).cast("double").alias("municipalities")
    )


def approx_population_quantiles(effective: DataFrame, period: int, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of municipal population per province from a mergeable quantile sketch."""
    pop = population(effective, period)
    q = pop.groupBy("prov_code").agg(
        F.count("*").alias("n"),
        F.percentile_approx("population", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "prov_code",
        "n",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


def revision_effect_on_totals(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Province populations of each corrected period with first deliveries only and with the
    corrections applied, and the change the corrections make."""
    from civicflow.operators.census import effective_counts

    first_files = files.where(F.col("revision") == 0)
    first_rows = rows.join(broadcast_if_small(first_files.select(F.col("file_name").alias("source_file"))), "source_file", "left_semi")
    revised = broadcast_if_small(
        files.where(F.col("revision") > 0).groupBy(F.col("period").cast("int").alias("period"))
        .agg(F.count("*").alias("revised_files"))
    )
    before = population(effective_counts(first_rows, first_files)).join(revised, "period", "left_semi")
    after = population(effective_counts(rows, files)).join(revised, "period", "left_semi")
    b = before.groupBy("period", "prov_code").agg(F.sum("population").cast("bigint").alias("population_before"))
    a = after.groupBy("period", "prov_code").agg(F.sum("population").cast("bigint").alias("population_after"))
    j = b.join(a, ["period", "prov_code"], "full_outer").join(revised, "period")
    before_pop, after_pop = F.coalesce("population_before", F.lit(0)), F.coalesce("population_after", F.lit(0))
    return j.select(
        "period", "prov_code", "revised_files",
        before_pop.alias("population_before"), after_pop.alias("population_after"),
        (after_pop - before_pop).alias("change"),
    )
