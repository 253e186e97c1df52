"""Counts by five-year age group: cleaning, indicators, projection and estimates between deliveries.

Age groups are numbered by their first year, 0 to 100; the last is open-ended. Wide forms hold the
21 groups of a key in an array, so that shifting a generation by one group needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import MEN_LABEL, WOMEN_LABEL, code_prefix, is_nine_digit_code, parse_count, standard_sex

GROUPS = range(0, 101, 5)
#: Groups whose women are counted as mothers: 15 to 44 years.
MOTHERS = range(15, 41, 5)


def age_group_counts(rows: DataFrame) -> DataFrame:
    """The clean count per period, municipality, sex and age group, the largest of repeated ones.

    The first number in an age label is the group's first year, whatever words surround it. Rows
    without a nine-digit code, a sex other than the total, a readable count and a known group are
    left out.
    """
    typed = rows.select(
        "period",
        code_prefix("municipio").alias("cod_ine"),
        standard_sex("sexo").alias("sexo"),
        F.regexp_extract("edad", "[0-9]+", 0).try_cast("int").alias("age_from"),
        parse_count("poblacion").alias("persons"),
    )
    valid = is_nine_digit_code("cod_ine") & F.col("sexo").isin(MEN_LABEL, WOMEN_LABEL) & F.col("age_from").isin(*GROUPS)
    return typed.where(valid & F.col("persons").isNotNull()).groupBy("period", "cod_ine", "sexo", "age_from").agg(F.max("persons").alias("persons"))


def age_structure_indicators(ages: DataFrame) -> DataFrame:
    """Ageing and dependency per period and municipality; a ratio to nobody is NULL."""

    def between(first: int, last: int) -> Column:
        return F.sum(F.when(F.col("age_from").between(first, last), F.col("persons")).otherwise(0))

    sums = ages.groupBy("period", "cod_ine").agg(F.sum("persons").alias("persons"), between(0, 10).alias("under_15"), between(65, 100).alias("over_64"))
    working = F.col("persons") - F.col("under_15") - F.col("over_64")
    return sums.select(
        "*",
        (100.0 * F.col("over_64") / F.nullif("under_15", F.lit(0))).alias("ageing_index"),
        (100.0 * (F.col("under_15") + F.col("over_64")) / F.nullif(working, F.lit(0))).alias("dependency_ratio"),
    )


def reconcile_age_counts(ages: DataFrame, effective: DataFrame) -> DataFrame:
    """Keys whose age groups do not add up to the stated count of their sex, with the reason."""
    sums = ages.groupBy("period", "cod_ine", "sexo").agg(F.sum("persons").alias("by_age"), F.count("*").cast("int").alias("age_groups"))
    stated = effective.select("period", "cod_ine", "sexo", F.col("persons").alias("stated"))
    status = F.when(F.col("stated").isNull(), "not_stated").when(F.col("age_groups") < len(GROUPS), "incomplete").otherwise("mismatch")
    compared = sums.join(stated, ["period", "cod_ine", "sexo"], "left")
    return compared.where(~F.col("by_age").eqNullSafe(F.col("stated"))).withColumn("status", status)


def _in_groups(period: int, sex: str) -> Column:
    """Persons of one period and sex in each age group, as an array; an absent group has 0."""
    mine = (F.col("period") == period) & (F.col("sexo") == sex)
    return F.array(*[F.sum(F.when(mine & (F.col("age_from") == g), F.col("persons")).otherwise(0)) for g in GROUPS])


def _grown(old: Column, new: Column) -> list[Column]:
    """Each group five years on, when every generation changes as the one before it did."""

    def ratio(part: Column, by: Column, of: Column) -> Column:
        return F.when(of == 0, 0.0).otherwise(part * by / of)

    last = len(GROUPS) - 1
    inner = [ratio(new[g - 1], new[g], old[g - 1]) for g in range(1, last)]
    return [*inner, ratio(new[last - 1] + new[last], new[last], old[last - 1] + old[last])]


def project_by_age(ages: DataFrame, before: int = 2020, latest: int = 2025) -> DataFrame:
    """Persons per province, sex and age group one step after ``latest``, from the change since ``before``.

    Births come last: they keep their ratio to the women of an age to be mothers, as projected.
    """
    columns = {f"{name}_{when}": _in_groups(period, sex) for name, sex in (("m", MEN_LABEL), ("w", WOMEN_LABEL)) for when, period in (("old", before), ("new", latest))}
    wide = ages.where(F.col("period").isin(before, latest)).groupBy(F.substring("cod_ine", 1, 2).alias("prov_code")).agg(*[c.alias(n) for n, c in columns.items()])
    grown = wide.select("*", *[F.array(*_grown(F.col(f"{s}_old"), F.col(f"{s}_new"))).alias(f"{s}_next") for s in ("m", "w")])
    places = [g // 5 for g in MOTHERS]
    mothers = sum((F.col("w_new")[i] for i in places), F.lit(0))
    to_be = sum((F.col("w_next")[i - 1] for i in places), F.lit(0.0))

    def sides(name: str, sex: str) -> Column:
        births = F.when(mothers == 0, 0.0).otherwise(F.col(f"{name}_new")[0] * to_be / mothers)
        following = F.concat(F.array(births), F.col(f"{name}_next"))
        zipped = F.arrays_zip(F.array(*[F.lit(g) for g in GROUPS]).alias("age_from"), F.col(f"{name}_new").alias("now"), following.alias("then"))
        return F.transform(zipped, lambda z: F.struct(F.lit(sex).alias("sexo"), z["age_from"].alias("age_from"), z["now"].alias("now"), z["then"].alias("then")))

    rows = grown.select("prov_code", F.explode(F.concat(sides("m", MEN_LABEL), sides("w", WOMEN_LABEL))).alias("r"))
    return rows.select("prov_code", "r.sexo", "r.age_from", F.col("r.now").alias(f"persons_{latest}"), F.col("r.then").alias(f"persons_{2 * latest - before}"))


def estimate_between(ages: DataFrame, effective: DataFrame, first: int = 2020, last: int = 2025) -> DataFrame:
    """Whole counts by age group for the periods between two deliveries by age, adding up to the stated totals.

    Each group weighs what lies between its two counts at that time; one delivered once has that
    count in both. Persons left over after rounding down go to the largest fractions, the lower age
    first among equal ones.
    """
    counts = ages.where(F.col("period").isin(first, last)).groupBy("cod_ine", "sexo", "age_from").agg(
        F.max(F.when(F.col("period") == first, F.col("persons"))).alias("a"), F.max(F.when(F.col("period") == last, F.col("persons"))).alias("b")
    )
    both = counts.groupBy("cod_ine", "sexo").agg(
        F.map_from_entries(F.collect_list(F.struct("age_from", F.struct(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b"))))).alias("known"),
        F.count("a").alias("n_a"), F.count("b").alias("n_b"),
    ).where("n_a > 0 AND n_b > 0")
    stated = effective.where((F.col("period") > first) & (F.col("period") < last)).select("period", "cod_ine", "sexo", F.col("persons").alias("stated"))
    joined = stated.join(both, ["cod_ine", "sexo"])

    def weight(age: Column) -> Column:
        pair = F.try_element_at("known", age)
        return F.coalesce((last - F.col("period")) * pair["a"] + (F.col("period") - first) * pair["b"], F.lit(0)).cast("decimal(38,0)")

    weighed = joined.withColumn("weights", F.transform(F.array(*[F.lit(g) for g in GROUPS]), lambda g: F.struct(g.alias("age_from"), weight(g).alias("weight"))))
    total = F.aggregate("weights", F.lit(0).cast("decimal(38,0)"), lambda x, w: (x + w["weight"]).cast("decimal(38,0)"))
    rows = weighed.withColumn("total", total).where("total > 0").select("period", "cod_ine", "sexo", "stated", "total", F.inline("weights"))
    product = (F.col("stated") * F.col("weight")).cast("decimal(38,0)")
    rows = rows.withColumns({"rest": product % F.col("total"), "share": F.expr("CAST(CAST(stated * weight AS DECIMAL(38,0)) div total AS BIGINT)")})
    key = Window.partitionBy("period", "cod_ine", "sexo")
    left = F.col("stated") - F.sum("share").over(key)
    place = F.row_number().over(key.orderBy(F.desc("rest"), "age_from"))
    return rows.select("period", "cod_ine", "sexo", "age_from", (F.col("share") + (place <= left).cast("long")).alias("persons"))


def net_migration_by_age(ages: DataFrame, chains: DataFrame, before: int = 2020, latest: int = 2025) -> DataFrame:
    """Persons gained or lost by each generation of a municipality, against its change nationwide.

    Counts are restated on today's map. Generations without a count in either period are left out.
    """
    current = chains.where("resolved").select("cod_ine", F.col("final_cod_ine").alias("current"))
    mapped = ages.where(F.col("period").isin(before, latest)).join(current, "cod_ine", "left").withColumn("cod_ine", F.coalesce("current", "cod_ine"))
    # The earlier count is put in the group that its generation has reached.
    reached = F.when(F.col("period") == latest, F.col("age_from")).otherwise(F.least(F.col("age_from") + 5, F.lit(GROUPS[-1])))
    pairs = mapped.groupBy("cod_ine", "sexo", reached.alias("age_from")).agg(
        *[F.sum(F.when(F.col("period") == p, F.col("persons"))).alias(f"persons_{p}") for p in (before, latest)]
    ).where(f"age_from > 0 AND persons_{before} IS NOT NULL AND persons_{latest} IS NOT NULL")
    sums = pairs.groupBy("sexo", "age_from").agg(F.sum(f"persons_{before}").alias("all_before"), F.sum(f"persons_{latest}").alias("all_latest"))
    # Half a person rounds up: (2ab + c) div 2c, in whole numbers.
    exact = f"CAST((CAST(2 * persons_{before} AS DECIMAL(19,0)) * CAST(all_latest AS DECIMAL(18,0)) + all_before) div (2 * all_before) AS BIGINT)"
    expected = F.when(F.col("all_before") == 0, 0).otherwise(F.expr(exact))
    joined = pairs.join(F.broadcast(sums), ["sexo", "age_from"]).withColumn("expected", expected)  # 40 rows of sums
    return joined.select("cod_ine", "sexo", "age_from", f"persons_{before}", f"persons_{latest}", "expected", (F.col(f"persons_{latest}") - F.col("expected")).alias("net_migration"))
