"""Operators that relate the deliveries to the municipality register.

Successor chains are resolved by iterating a frontier join: each step joins only the codes
still being followed with the register, which is hash-partitioned on its code once and
checkpointed, so later steps shuffle only the frontier. Each step's frontier is checkpointed
as well, which keeps the lineage short however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.parsing import SEX_LABELS, fold_accents, is_nine_digit_code
from civicflow.operators.census import population, standardized
from civicflow.session import ensure_checkpoint_dir

CHAIN_COLUMNS = ["cod_ine", "final_cod_ine", "hops", "resolved"]


def _checkpoint(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def resolve_successor_chains(register: DataFrame, max_steps: int | None = None, as_of: Column | None = None) -> DataFrame:
    """Final successor of every dissolved municipality.

    Starting from its ``sucesor``, links are followed until a code that still exists
    (resolved), a dissolved code without successor or a code missing from the register
    (unresolved, final is that code), or a code already visited on the chain (unresolved,
    final NULL). ``hops`` counts the links followed; it is 0 when there is no successor.

    With ``as_of``, a period for each dissolved municipality (an expression over the register's
    columns), its chain ends at the first code that still existed then. Municipalities without such
    a period are left out.
    """
    reg = register.select("cod_ine", "baja", "sucesor")
    parts = max(1, reg.rdd.getNumPartitions())
    lookup = _checkpoint(
        reg.select(
            F.col("cod_ine").alias("cur"),
            F.col("baja").alias("cur_baja"),
            F.col("sucesor").alias("cur_next"),
            F.lit(True).alias("in_register"),
        ).repartition(parts, "cur")
    )
    # Without a period nothing but a missing end counts as existing.
    moment = F.lit(2**31 - 1) if as_of is None else as_of
    start = reg.where(F.col("baja").isNotNull()).withColumn("moment", moment.cast("int")).where("moment IS NOT NULL").select(
        "cod_ine",
        "moment",
        F.col("sucesor").alias("cur"),
        F.lit(1).alias("hops"),
        F.array("cod_ine").alias("visited"),
    )
    finished = [
        start.where(F.col("cur").isNull()).select(
            "cod_ine",
            F.lit(None).cast("string").alias("final_cod_ine"),
            F.lit(0).alias("hops"),
            F.lit(False).alias("resolved"),
        )
    ]
    active = _checkpoint(start.where(F.col("cur").isNotNull()))
    step = 0
    while active.limit(1).count() > 0:
        step += 1
        if max_steps is not None and step > max_steps:
            raise RuntimeError(f"successor chains longer than {max_steps} links")
        state = (
            F.when(F.array_contains("visited", F.col("cur")), "cycle")
            .when(F.col("in_register").isNull(), "unknown")
            .when(F.col("cur_baja").isNull() | (F.col("cur_baja") >= F.col("moment")), "resolved")
            .when(F.col("cur_next").isNull(), "dead_end")
            .otherwise("continue")
        )
        j = _checkpoint(active.join(lookup, "cur", "left").withColumn("state", state))
        finished.append(
            j.where(F.col("state") != "continue").select(
                "cod_ine",
                F.when(F.col("state") != "cycle", F.col("cur")).alias("final_cod_ine"),
                "hops",
                (F.col("state") == "resolved").alias("resolved"),
            )
        )
        active = j.where(F.col("state") == "continue").select(
            "cod_ine",
            "moment",
            F.col("cur_next").alias("cur"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("visited", F.array("cur")).alias("visited"),
        )
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("cod_ine", "final_cod_ine", F.col("hops").cast("int").alias("hops"), "resolved")


def population_on_current_boundaries(effective: DataFrame, chains: DataFrame) -> DataFrame:
    """Each period's population restated on today's map, merged codes added to their successor."""
    pop = population(effective).select("period", "cod_ine", "population")
    target = chains.where(F.col("resolved")).select("cod_ine", F.col("final_cod_ine").alias("current"))
    mapped = pop.join(target, "cod_ine", "left").select(
        "period", F.coalesce("current", "cod_ine").alias("cod_ine"), "population"
    )
    return mapped.groupBy("period", "cod_ine").agg(
        F.sum("population").cast("bigint").alias("population"), F.count("*").alias("codes")
    )


def register_consistency(effective: DataFrame, register: DataFrame) -> DataFrame:
    """Where each delivered code appears, against the register's lifetime of that code."""
    seen = effective.groupBy("cod_ine").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").cast("int").alias("periods"),
    )
    reg = register.select("cod_ine", "alta", "baja", F.lit(True).alias("known"))
    j = seen.join(reg, "cod_ine", "left")
    status = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("first_period") < F.col("alta"), "before_alta")
        .when(F.col("baja").isNotNull() & (F.col("last_period") > F.col("baja")), "after_baja")
        .otherwise("ok")
    )
    return j.select("cod_ine", "first_period", "last_period", "periods", status.alias("status"))


def missing_municipalities_report(effective: DataFrame, register: DataFrame, periods: list[int]) -> DataFrame:
    """Registered municipalities whose counts are absent or incomplete in a period.

    Each register row is expanded to the delivered periods of its lifetime with a generator
    over the (small) period list, which avoids a cross join.
    """
    plist = F.array(*[F.lit(int(p)) for p in periods])
    alive = register.select(
        "cod_ine",
        "prov_code",
        F.explode(
            F.filter(plist, lambda p: (p >= F.col("alta")) & (F.col("baja").isNull() | (p <= F.col("baja"))))
        ).alias("period"),
    )
    present = effective.groupBy("period", "cod_ine").agg(F.collect_set("sexo").alias("present"))
    labels = F.array(*[F.lit(s) for s in SEX_LABELS])
    j = alive.join(present, ["period", "cod_ine"], "left")
    missing = F.array_sort(F.array_except(labels, F.coalesce("present", F.array().cast("array<string>"))))
    return j.select("period", "cod_ine", "prov_code", missing.alias("missing")).where(F.size("missing") > 0)


def municipality_name_history(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Name versions of each municipality with their first and last period.

    The name of a code in a period comes from the latest-received file of that period
    holding it (the greatest spelling if the file has several). Consecutive present periods
    with the same normalised name form one version.
    """
    std = standardized(rows, files)
    ok = std.where(is_nine_digit_code("cod_ine") & F.col("nombre").isNotNull() & F.col("period").isNotNull())
    named = ok.groupBy("cod_ine", "period").agg(
        F.max(F.struct("received_at", "source_file", "nombre")).alias("w")
    ).select("cod_ine", "period", F.col("w.nombre").alias("nombre"))
    w = Window.partitionBy("cod_ine").orderBy("period")
    changed = F.coalesce(F.lag("nombre").over(w) != F.col("nombre"), F.lit(True)).cast("int")
    versions = named.withColumn("version", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = versions.groupBy("cod_ine", "version").agg(
        F.first("nombre").alias("nombre"),
        F.min("period").cast("int").alias("valid_from"),
        F.max("period").cast("int").alias("valid_to"),
    )
    last = Window.partitionBy("cod_ine")
    return runs.select(
        "cod_ine",
        "nombre",
        "valid_from",
        "valid_to",
        (F.col("version") == F.max("version").over(last)).alias("current"),
    )


def revision_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """What each corrected delivery changes against the first delivery of its period."""
    from civicflow.operators.census import valid_rows

    valid = valid_rows(standardized(rows, files).drop("nombre"))
    new = valid.where(F.col("revision") > 0).groupBy("source_file", "period", "cod_ine", "sexo").agg(
        F.max("persons").alias("new_persons")
    )
    old = valid.where(F.col("revision") == 0).groupBy("period", "cod_ine", "sexo").agg(
        F.max(F.struct("received_at", "source_file", "persons")).alias("w")
    ).select("period", "cod_ine", "sexo", F.col("w.persons").alias("old_persons"))
    j = new.join(old, ["period", "cod_ine", "sexo"], "left")
    return j.where(F.col("old_persons").isNull() | (F.col("old_persons") != F.col("new_persons"))).select(
        F.col("source_file").alias("revised_file"),
        "period",
        "cod_ine",
        "sexo",
        "old_persons",
        "new_persons",
        (F.col("new_persons") - F.col("old_persons")).alias("delta"),
    )


def municipality_merger_impact(effective: DataFrame, chains: DataFrame, register: DataFrame, periods: list[int]) -> DataFrame:
    """For each dissolved municipality with a resolved successor: its population in its last
    period, and the successor's population then and in the next delivered period, to check
    restated series for the jump a merger causes."""
    pop = population(effective).select("period", "cod_ine", "population")
    plist = sorted(int(p) for p in periods)
    nxt = F.element_at(F.filter(F.array(*[F.lit(p) for p in plist]), lambda p: p > F.col("baja")), 1)
    merged = chains.where(F.col("resolved")).join(register.select("cod_ine", "baja"), "cod_ine").select(
        "cod_ine", "final_cod_ine", F.col("baja").alias("last_period"), nxt.alias("next_period")
    )
    own = pop.select(F.col("cod_ine"), F.col("period").alias("last_period"), F.col("population").alias("dissolved_population"))
    before = pop.select(F.col("cod_ine").alias("final_cod_ine"), F.col("period").alias("last_period"),
                        F.col("population").alias("successor_before"))
    after = pop.select(F.col("cod_ine").alias("final_cod_ine"), F.col("period").alias("next_period"),
                       F.col("population").alias("successor_after"))
    j = (merged.join(own, ["cod_ine", "last_period"], "left")
         .join(before, ["final_cod_ine", "last_period"], "left")
         .join(after, ["final_cod_ine", "next_period"], "left"))
    return j.select(
        "cod_ine", "final_cod_ine", "last_period", "next_period", "dissolved_population",
        "successor_before", "successor_after",
        (F.col("successor_after") - F.col("successor_before")).alias("successor_change"),
    )


def migration_balance_proxy(effective: DataFrame, register: DataFrame, periods: list[int]) -> DataFrame:
    """Change in population per period and municipality, less what it absorbed from merged ones.

    A merged municipality counts for the one that still existed, along its successors, in the first
    period after its end. Births and deaths stay in the balance.
    """
    known = F.array(*[F.lit(p) for p in sorted(periods)])
    following = F.try_element_at(F.filter(known, lambda p: p > F.col("baja")), F.lit(1))
    previous = F.array_max(F.filter(known, lambda p: p < F.col("period")))
    pop = population(effective).select("cod_ine", "period", "population")
    before = pop.select("cod_ine", F.col("period").alias("previous_period"), F.col("population").alias("earlier"))

    chains = resolve_successor_chains(register, as_of=following).where("resolved").select("cod_ine", "final_cod_ine")
    ended = register.select("cod_ine", following.alias("period")).withColumn("previous_period", previous)
    absorbed = chains.join(ended, "cod_ine").join(before, ["cod_ine", "previous_period"])
    absorbed = absorbed.groupBy(F.col("final_cod_ine").alias("cod_ine"), "period").agg(F.sum("earlier").alias("absorbed"))

    alive = pop.join(register.select("cod_ine", "baja"), "cod_ine").where("baja IS NULL OR baja >= period").withColumn("previous_period", previous)
    found = alive.join(before, ["cod_ine", "previous_period"]).join(absorbed, ["cod_ine", "period"], "left").fillna(0, ["absorbed"])
    change = F.col("population") - F.col("earlier")
    return found.select("period", "cod_ine", "previous_period", change.alias("change"), "absorbed", (change - F.col("absorbed")).alias("balance"))


def _name_forms(name: str) -> Column:
    """The forms of a name such as ``A / B``: lower case, without accents and repeated spaces."""
    plain = F.trim(F.regexp_replace(fold_accents(F.lower(name)), " +", " "))
    return F.filter(F.transform(F.split(plain, " / "), lambda form: F.trim(form)), lambda form: form != "")


def link_names_to_register(names: DataFrame, register: DataFrame) -> DataFrame:
    """The official code of each (prov_code, nombre), if exactly one registered municipality has that name.

    Names with several forms match by any of them. ``candidates`` counts the matches, dissolved
    municipalities included.
    """
    wanted = names.select("prov_code", "nombre").where("prov_code IS NOT NULL AND nombre IS NOT NULL").distinct()
    asked = wanted.select("prov_code", "nombre", F.explode(_name_forms("nombre")).alias("form"))
    listed = register.select("prov_code", "mun_id", "cod_ine", F.explode(_name_forms("nombre")).alias("form"))
    matches = asked.join(listed, ["prov_code", "form"]).select("prov_code", "nombre", "mun_id", "cod_ine").distinct()
    matches = matches.groupBy("prov_code", "nombre").agg(F.count("*").alias("candidates"), F.min("cod_ine").alias("cod_ine"))
    return wanted.join(matches, ["prov_code", "nombre"], "left").select(
        "prov_code", "nombre", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("cod_ine")).alias("cod_ine")
    )


def complete_yearly_series(effective: DataFrame) -> DataFrame:
    """A population for every year between a municipality's first and last count, on straight lines between counts."""
    pop = population(effective).select("cod_ine", "period", F.col("population").cast("double").alias("population"))
    ordered = Window.partitionBy("cod_ine").orderBy("period")
    steps = pop.withColumns({"until": F.lead("period").over(ordered), "reached": F.lead("population").over(ordered)})
    years = F.sequence("period", F.coalesce(F.col("until") - 1, "period"))
    rows = steps.select("*", F.explode(years).alias("year"))
    gone = F.col("year") - F.col("period")
    between = F.col("population") + (F.col("reached") - F.col("population")) * gone / (F.col("until") - F.col("period"))
    return rows.select("year", "cod_ine", F.when(gone == 0, F.col("population")).otherwise(between).alias("population"), (gone > 0).alias("estimated"))
