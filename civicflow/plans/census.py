"""Population statistics jobs over the delivered counts.

Each job reads the tables it needs from ``data_dir`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the tables registered as views
under their names; the test suite runs them in DuckDB to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import census, register, statistics
from civicflow.sources.catalog import load

LATEST_PERIOD = 2025


def _effective(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.effective_counts(load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files"))


def standardize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of every delivered row (period, codes, normalised name, sex, count)."""
    return census.standardize_rows(load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files"))


def effective_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean count per period, municipality and sex; the latest delivery of a period wins."""
    return _effective(spark, data_dir)


def province_totals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, men, women and municipalities counted per province and period."""
    return statistics.province_totals_by_period(_effective(spark, data_dir), load(spark, data_dir, "provincias"))


def national_totals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population, men and women of the whole country per period."""
    return statistics.national_totals_by_period(_effective(spark, data_dir))


def regional_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per period at province, region and country level."""
    return statistics.regional_rollup_by_period(_effective(spark, data_dir), load(spark, data_dir, "provincias"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous delivered period, absolute and relative."""
    return statistics.year_over_year_change(_effective(spark, data_dir), load(spark, data_dir, "padron_files"))


def flag_population_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible jumps between consecutive periods, for review before publication."""
    return statistics.flag_population_jumps(year_over_year_change(spark, data_dir))


def population_rank_within_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each municipality within its province in the latest period."""
    return statistics.population_rank_within_province(_effective(spark, data_dir), LATEST_PERIOD)


def top_growing_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fastest-growing municipalities of each province between 2015 and 2025."""
    return statistics.top_growing_municipalities(_effective(spark, data_dir), 2015, LATEST_PERIOD, 10)


def depopulation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive falling periods of each municipality."""
    return statistics.depopulation_streaks(_effective(spark, data_dir), load(spark, data_dir, "padron_files"))


def sex_ratio_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men per hundred women in each municipality in the latest period."""
    return statistics.sex_ratio_by_municipality(_effective(spark, data_dir), LATEST_PERIOD)


def women_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of women per province and period."""
    return statistics.women_share_by_province(_effective(spark, data_dir))


def population_wide_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per municipality with one population column per delivered period."""
    files = load(spark, data_dir, "padron_files")
    return statistics.population_wide_by_period(_effective(spark, data_dir), statistics.period_list(files))


def municipality_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities and people per published size band and period."""
    return statistics.municipality_size_bands(_effective(spark, data_dir))


def province_concentration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each province living in its largest and its five largest municipalities."""
    return statistics.province_concentration_share(_effective(spark, data_dir), LATEST_PERIOD, 5)


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants per square kilometre of registered municipalities."""
    return statistics.population_density(_effective(spark, data_dir), load(spark, data_dir, "municipios"), LATEST_PERIOD)


def impute_missing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cube completed where exactly one of total, men and women is missing."""
    return statistics.impute_missing_parts(_effective(spark, data_dir))


def reconcile_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatched totals and missing rows for every period and municipality."""
    return statistics.reconcile_all_periods(_effective(spark, data_dir))


def snapshot_diff_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between 2024 and 2025 keyed by stable code and sex."""
    return statistics.snapshot_diff_by_code(_effective(spark, data_dir), 2024, LATEST_PERIOD)


def forecast_next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """2026 population from a straight-line trend over 2016-2025."""
    return statistics.forecast_next_period(_effective(spark, data_dir), 2016, LATEST_PERIOD, 2026)


def approx_distinct_municipalities_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct municipality codes per period and province in the raw deliveries."""
    return statistics.approx_distinct_municipalities(standardize_rows(spark, data_dir))


def approx_population_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated population quartiles of the municipalities of each province."""
    return statistics.approx_population_quantiles(_effective(spark, data_dir), LATEST_PERIOD)


def resolve_successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current successor of every dissolved municipality."""
    return register.resolve_successor_chains(load(spark, data_dir, "municipios"))


def population_on_current_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period's population restated on today's municipal map."""
    chains = resolve_successor_chains(spark, data_dir)
    return register.population_on_current_boundaries(_effective(spark, data_dir), chains)


def register_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered codes against the register: unknown, before creation or after dissolution."""
    return register.register_consistency(_effective(spark, data_dir), load(spark, data_dir, "municipios"))


def missing_municipalities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered municipalities absent or incomplete in a period's deliveries."""
    files = load(spark, data_dir, "padron_files")
    return register.missing_municipalities_report(
        _effective(spark, data_dir), load(spark, data_dir, "municipios"), statistics.period_list(files)
    )


def migration_balance_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in population that mergers don't explain, per municipality and period."""
    periods = statistics.period_list(load(spark, data_dir, "padron_files"))
    return register.migration_balance_proxy(_effective(spark, data_dir), load(spark, data_dir, "municipios"), periods)


def link_names_to_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official codes for the delivered names, as for data that carry names alone."""
    return register.link_names_to_register(standardize_rows(spark, data_dir), load(spark, data_dir, "municipios"))


def complete_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A population for every municipality and year, estimated where no delivery has one."""
    return register.complete_yearly_series(_effective(spark, data_dir))


def municipality_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name versions of each municipality with first and last period."""
    return register.municipality_name_history(load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files"))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each late corrected delivery changes against the first delivery of its period."""
    return register.revision_changes(load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files"))


def cluster_municipality_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each municipality's population trajectory over all periods."""
    from civicflow.operators.trajectories import trajectory_shapes

    return trajectory_shapes(_effective(spark, data_dir), load(spark, data_dir, "padron_files"))


def municipality_merger_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successor population before and after absorbing each dissolved municipality."""
    files = load(spark, data_dir, "padron_files")
    return register.municipality_merger_impact(
        _effective(spark, data_dir), resolve_successor_chains(spark, data_dir), load(spark, data_dir, "municipios"),
        statistics.period_list(files),
    )


def revision_effect_on_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How corrected deliveries change the province totals of their period."""
    return statistics.revision_effect_on_totals(
        load(spark, data_dir, "padron_rows"), load(spark, data_dir, "padron_files")
    )


# --- The same results as SQL statements (DuckDB dialect, tables registered as views) -----

STANDARDIZED_ROWS_SQL = r"""
SELECT r.source_file,
       CAST(f.period AS INTEGER) AS period,
       f.received_at, f.revision,
       split_part(r.provincia, ' ', 1) AS prov_code,
       split_part(r.municipio, ' ', 1) AS cod_ine,
       NULLIF(nfc_normalize(regexp_replace(trim(CASE WHEN strpos(r.municipio, ' ') > 0
              THEN substr(r.municipio, strpos(r.municipio, ' ') + 1) END), ' {2,}', ' ', 'g')), '') AS nombre,
       CASE lower(trim(r.sexo)) WHEN 'ambos sexos' THEN 'Ambos sexos'
            WHEN 'hombres' THEN 'Hombres' WHEN 'mujeres' THEN 'Mujeres' END AS sexo,
       CASE WHEN regexp_full_match(trim(r.total), '[0-9]+') THEN TRY_CAST(trim(r.total) AS BIGINT)
            WHEN regexp_full_match(trim(r.total), '[0-9]{1,3}(\.[0-9]{3})+')
            THEN TRY_CAST(replace(trim(r.total), '.', '') AS BIGINT) END AS persons
FROM padron_rows r LEFT JOIN padron_files f ON r.source_file = f.file_name
"""

_BASE = (
    "WITH std AS (" + STANDARDIZED_ROWS_SQL + """),
valid AS (SELECT * FROM std WHERE regexp_full_match(cod_ine, '[0-9]{9}')
          AND sexo IS NOT NULL AND persons IS NOT NULL),
eff AS (SELECT period, substr(cod_ine, 1, 2) AS prov_code, cod_ine, sexo, persons, source_file
        FROM (SELECT *, row_number() OVER (PARTITION BY period, cod_ine, sexo
                     ORDER BY received_at DESC NULLS LAST, source_file DESC, persons DESC) AS rn
              FROM valid) WHERE rn = 1),
pop AS (SELECT period, prov_code, cod_ine, persons AS population FROM eff WHERE sexo = 'Ambos sexos'),
wide AS (SELECT period, cod_ine,
                max(persons) FILTER (WHERE sexo = 'Ambos sexos') AS ambos,
                max(persons) FILTER (WHERE sexo = 'Hombres') AS hombres,
                max(persons) FILTER (WHERE sexo = 'Mujeres') AS mujeres
         FROM eff GROUP BY period, cod_ine),
per AS (SELECT DISTINCT CAST(period AS INTEGER) AS period FROM padron_files WHERE period IS NOT NULL),
seq AS (SELECT period, row_number() OVER (ORDER BY period) AS idx,
               lag(period) OVER (ORDER BY period) AS previous_period FROM per)
"""
)

STANDARDIZE_ROWS_SQL = (
    "SELECT source_file, period, prov_code, cod_ine, nombre, sexo, persons FROM (" + STANDARDIZED_ROWS_SQL + ")"
)

EFFECTIVE_COUNTS_SQL = _BASE + "SELECT * FROM eff"

PROVINCE_TOTALS_SQL = _BASE + """
SELECT e.period, e.prov_code, p.nombre AS provincia,
       count(*) FILTER (WHERE sexo = 'Ambos sexos') AS municipalities,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Ambos sexos'), 0) AS population,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Hombres'), 0) AS hombres,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Mujeres'), 0) AS mujeres
FROM eff e LEFT JOIN provincias p ON p.prov_code = e.prov_code
GROUP BY e.period, e.prov_code, p.nombre
"""

NATIONAL_TOTALS_SQL = _BASE + """
SELECT period,
       count(*) FILTER (WHERE sexo = 'Ambos sexos') AS municipalities,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Ambos sexos'), 0) AS population,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Hombres'), 0) AS hombres,
       coalesce(sum(persons) FILTER (WHERE sexo = 'Mujeres'), 0) AS mujeres
FROM eff GROUP BY period
"""

REGIONAL_ROLLUP_SQL = _BASE + """,
pp AS (SELECT pop.*, pr.comunidad FROM pop LEFT JOIN provincias pr ON pr.prov_code = pop.prov_code)
SELECT period, 'province' AS level, comunidad, prov_code,
       count(DISTINCT cod_ine) AS municipalities, sum(population) AS population
FROM pp GROUP BY period, comunidad, prov_code
UNION ALL
SELECT period, 'region', comunidad, NULL, count(DISTINCT cod_ine), sum(population)
FROM pp GROUP BY period, comunidad
UNION ALL
SELECT period, 'country', NULL, NULL, count(DISTINCT cod_ine), sum(population)
FROM pp GROUP BY period
"""

_YOY = _BASE + """,
yoy AS (SELECT c.period, c.cod_ine, s.previous_period, c.population,
               p.population AS previous_population, c.population - p.population AS change,
               CASE WHEN p.population = 0 THEN NULL
                    ELSE (c.population - p.population) / CAST(p.population AS DOUBLE) END AS change_pct
        FROM pop c JOIN seq s ON s.period = c.period
        JOIN pop p ON p.period = s.previous_period AND p.cod_ine = c.cod_ine)
"""

YEAR_OVER_YEAR_SQL = _YOY + "SELECT * FROM yoy"

FLAG_JUMPS_SQL = _YOY + """
SELECT period, cod_ine, previous_population, population, change, change_pct FROM yoy
WHERE abs(change) >= 100 AND (previous_population = 0 OR abs(change_pct) > 0.5)
"""

RANK_WITHIN_PROVINCE_SQL = _BASE + """
SELECT prov_code, cod_ine, population,
       rank() OVER (PARTITION BY prov_code ORDER BY population DESC) AS rank,
       CASE WHEN sum(population) OVER (PARTITION BY prov_code) = 0 THEN NULL
            ELSE population / CAST(sum(population) OVER (PARTITION BY prov_code) AS DOUBLE) END AS share
FROM pop WHERE period = 2025
"""

TOP_GROWING_SQL = _BASE + """
SELECT * FROM (
  SELECT a.prov_code,
         row_number() OVER (PARTITION BY a.prov_code ORDER BY b.population - a.population DESC, a.cod_ine) AS position,
         a.cod_ine, a.population AS pop_2015, b.population AS pop_2025, b.population - a.population AS growth
  FROM pop a JOIN pop b ON a.cod_ine = b.cod_ine AND a.period = 2015 AND b.period = 2025)
WHERE position <= 10
"""

DEPOPULATION_STREAKS_SQL = _BASE + """,
pi AS (SELECT pop.cod_ine, pop.period, seq.idx, pop.population FROM pop JOIN seq ON seq.period = pop.period),
falls AS (SELECT c.cod_ine, c.period, c.idx FROM pi c
          JOIN pi p ON p.cod_ine = c.cod_ine AND p.idx = c.idx - 1 WHERE p.population > c.population),
isl AS (SELECT *, idx - row_number() OVER (PARTITION BY cod_ine ORDER BY idx) AS grp FROM falls),
runs AS (SELECT cod_ine, grp, count(*) AS len, max(period) AS end_period, max(idx) AS end_idx
         FROM isl GROUP BY cod_ine, grp)
SELECT cod_ine, len AS longest, end_period AS streak_end, falls FROM (
  SELECT *, row_number() OVER (PARTITION BY cod_ine ORDER BY len DESC, end_idx DESC) AS rn,
         sum(len) OVER (PARTITION BY cod_ine) AS falls FROM runs)
WHERE rn = 1
"""

SEX_RATIO_SQL = _BASE + """
SELECT cod_ine, hombres, mujeres,
       CASE WHEN mujeres = 0 THEN NULL ELSE 100.0 * hombres / mujeres END AS ratio
FROM wide WHERE period = 2025 AND hombres IS NOT NULL AND mujeres IS NOT NULL
"""

WOMEN_SHARE_SQL = _BASE + """
SELECT period, substr(cod_ine, 1, 2) AS prov_code, sum(hombres) AS hombres, sum(mujeres) AS mujeres,
       CASE WHEN sum(hombres) + sum(mujeres) = 0 THEN NULL
            ELSE sum(mujeres) / CAST(sum(hombres) + sum(mujeres) AS DOUBLE) END AS share
FROM wide WHERE hombres IS NOT NULL AND mujeres IS NOT NULL
GROUP BY period, substr(cod_ine, 1, 2)
"""

# Delivered periods: 1996, then every year from 1998 to 2025.
_WIDE_PERIODS = [1996, *range(1998, 2026)]

POPULATION_WIDE_SQL = _BASE + (
    "SELECT cod_ine, prov_code, "
    + ", ".join(f"max(population) FILTER (WHERE period = {p}) AS p{p}" for p in _WIDE_PERIODS)
    + " FROM pop GROUP BY cod_ine, prov_code"
)

SIZE_BANDS_SQL = _BASE + """
SELECT period, band, count(*) AS municipalities, sum(population) AS population FROM (
  SELECT period, population, CASE
    WHEN population BETWEEN 0 AND 100 THEN '0-100'
    WHEN population BETWEEN 101 AND 500 THEN '101-500'
    WHEN population BETWEEN 501 AND 1000 THEN '501-1000'
    WHEN population BETWEEN 1001 AND 2000 THEN '1001-2000'
    WHEN population BETWEEN 2001 AND 5000 THEN '2001-5000'
    WHEN population BETWEEN 5001 AND 10000 THEN '5001-10000'
    WHEN population BETWEEN 10001 AND 20000 THEN '10001-20000'
    WHEN population BETWEEN 20001 AND 50000 THEN '20001-50000'
    WHEN population BETWEEN 50001 AND 100000 THEN '50001-100000'
    WHEN population BETWEEN 100001 AND 500000 THEN '100001-500000'
    WHEN population >= 500001 THEN '500001+' END AS band
  FROM pop) WHERE band IS NOT NULL
GROUP BY period, band
"""

CONCENTRATION_SQL = _BASE + """,
r AS (SELECT prov_code, cod_ine, population,
             row_number() OVER (PARTITION BY prov_code ORDER BY population DESC, cod_ine) AS rn
      FROM pop WHERE period = 2025)
SELECT prov_code, sum(population) AS population,
       max(cod_ine) FILTER (WHERE rn = 1) AS largest,
       CASE WHEN sum(population) = 0 THEN NULL
            ELSE max(population) FILTER (WHERE rn = 1) / CAST(sum(population) AS DOUBLE) END AS top1_share,
       CASE WHEN sum(population) = 0 THEN NULL
            ELSE sum(population) FILTER (WHERE rn <= 5) / CAST(sum(population) AS DOUBLE) END AS top5_share
FROM r GROUP BY prov_code
"""

DENSITY_SQL = _BASE + """
SELECT p.cod_ine, m.nombre, p.population, m.superficie_km2, p.population / m.superficie_km2 AS density
FROM pop p JOIN municipios m ON m.cod_ine = p.cod_ine
WHERE p.period = 2025 AND m.superficie_km2 > 0
"""

IMPUTE_SQL = _BASE + """
SELECT period, cod_ine, sexo, persons, false AS derived FROM eff
UNION ALL
SELECT * FROM (
  SELECT period, cod_ine,
         CASE WHEN ambos IS NULL THEN 'Ambos sexos' WHEN hombres IS NULL THEN 'Hombres' ELSE 'Mujeres' END AS sexo,
         CASE WHEN ambos IS NULL THEN hombres + mujeres WHEN hombres IS NULL THEN ambos - mujeres
              ELSE ambos - hombres END AS persons,
         true AS derived
  FROM wide
  WHERE (CASE WHEN ambos IS NULL THEN 1 ELSE 0 END + CASE WHEN hombres IS NULL THEN 1 ELSE 0 END
         + CASE WHEN mujeres IS NULL THEN 1 ELSE 0 END) = 1)
WHERE persons >= 0
"""

RECONCILE_ALL_SQL = _BASE + """
SELECT * FROM (
  SELECT period, cod_ine, ambos, hombres, mujeres,
         CASE WHEN ambos IS NULL THEN 'missing_total'
              WHEN hombres IS NULL OR mujeres IS NULL THEN 'missing_part'
              WHEN hombres + mujeres <> ambos THEN 'mismatch' END AS status
  FROM wide) WHERE status IS NOT NULL
"""

SNAPSHOT_DIFF_BY_CODE_SQL = _BASE + """
SELECT coalesce(a.cod_ine, b.cod_ine) AS cod_ine, coalesce(a.sexo, b.sexo) AS sexo,
       coalesce(a.persons, 0) AS persons_2024, coalesce(b.persons, 0) AS persons_2025,
       coalesce(b.persons, 0) - coalesce(a.persons, 0) AS change
FROM (SELECT * FROM eff WHERE period = 2024) a
FULL OUTER JOIN (SELECT * FROM eff WHERE period = 2025) b ON a.cod_ine = b.cod_ine AND a.sexo = b.sexo
WHERE coalesce(a.persons, 0) <> coalesce(b.persons, 0)
"""

FORECAST_SQL = _BASE + """
SELECT cod_ine, count(*) AS points, regr_slope(population, period) AS slope,
       greatest(regr_intercept(population, period) + regr_slope(population, period) * 2026, 0) AS forecast_2026
FROM pop WHERE period BETWEEN 2016 AND 2025
GROUP BY cod_ine HAVING count(*) >= 5
"""

_CHAINS = """,
walk AS (SELECT * FROM chain_walk),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cod_ine ORDER BY hops DESC) AS rn FROM walk) WHERE rn = 1),
chains AS (
  SELECT l.cod_ine,
         CASE WHEN list_contains(l.visited, l.cur) THEN NULL ELSE l.cur END AS final_cod_ine,
         l.hops,
         (NOT list_contains(l.visited, l.cur)) AND m.cod_ine IS NOT NULL AND m.baja IS NULL AS resolved
  FROM last l LEFT JOIN municipios m ON m.cod_ine = l.cur
  UNION ALL
  SELECT cod_ine, NULL, 0, false FROM municipios WHERE baja IS NOT NULL AND sucesor IS NULL)
"""

_WALK = """WITH RECURSIVE chain_walk(cod_ine, cur, hops, visited) AS (
  SELECT cod_ine, sucesor, 1, [cod_ine] FROM municipios WHERE baja IS NOT NULL AND sucesor IS NOT NULL
  UNION ALL
  SELECT w.cod_ine, m.sucesor, w.hops + 1, list_append(w.visited, w.cur)
  FROM chain_walk w JOIN municipios m ON m.cod_ine = w.cur
  WHERE NOT list_contains(w.visited, w.cur) AND m.baja IS NOT NULL AND m.sucesor IS NOT NULL)
"""

SUCCESSOR_CHAINS_SQL = _WALK + _CHAINS + "SELECT * FROM chains"

CURRENT_BOUNDARIES_SQL = (
    _WALK + ", " + _BASE[len("WITH "):] + _CHAINS + """
SELECT p.period, coalesce(c.final_cod_ine, p.cod_ine) AS cod_ine, sum(p.population) AS population, count(*) AS codes
FROM pop p LEFT JOIN (SELECT * FROM chains WHERE resolved) c ON c.cod_ine = p.cod_ine
GROUP BY p.period, coalesce(c.final_cod_ine, p.cod_ine)
"""
)

REGISTER_CONSISTENCY_SQL = _BASE + """,
s AS (SELECT cod_ine, min(period) AS fp, max(period) AS lp, count(DISTINCT period) AS n FROM eff GROUP BY cod_ine)
SELECT s.cod_ine, s.fp AS first_period, s.lp AS last_period, s.n AS periods,
       CASE WHEN m.cod_ine IS NULL THEN 'unknown' WHEN s.fp < m.alta THEN 'before_alta'
            WHEN m.baja IS NOT NULL AND s.lp > m.baja THEN 'after_baja' ELSE 'ok' END AS status
FROM s LEFT JOIN municipios m ON m.cod_ine = s.cod_ine
"""

MISSING_MUNICIPALITIES_SQL = _BASE + """,
alive AS (SELECT per.period, m.cod_ine, m.prov_code FROM municipios m
          JOIN per ON per.period >= m.alta AND (m.baja IS NULL OR per.period <= m.baja)),
pres AS (SELECT period, cod_ine, list(sexo) AS s FROM eff GROUP BY period, cod_ine)
SELECT * FROM (
  SELECT a.period, a.cod_ine, a.prov_code,
         list_sort(list_filter(['Ambos sexos', 'Hombres', 'Mujeres'],
                               lambda x: NOT list_contains(coalesce(p.s, []), x))) AS missing
  FROM alive a LEFT JOIN pres p ON p.period = a.period AND p.cod_ine = a.cod_ine)
WHERE len(missing) > 0
"""

NAME_HISTORY_SQL = _BASE + """,
nm AS (SELECT cod_ine, period, nombre FROM (
         SELECT cod_ine, period, nombre, row_number() OVER (PARTITION BY cod_ine, period
                ORDER BY received_at DESC NULLS LAST, source_file DESC, nombre DESC) AS rn
         FROM std WHERE regexp_full_match(cod_ine, '[0-9]{9}') AND nombre IS NOT NULL AND period IS NOT NULL)
       WHERE rn = 1),
ch AS (SELECT *, CASE WHEN lag(nombre) OVER (PARTITION BY cod_ine ORDER BY period) = nombre THEN 0 ELSE 1 END AS c FROM nm),
v AS (SELECT *, sum(c) OVER (PARTITION BY cod_ine ORDER BY period ROWS UNBOUNDED PRECEDING) AS ver FROM ch),
r AS (SELECT cod_ine, ver, any_value(nombre) AS nombre, min(period) AS valid_from, max(period) AS valid_to
      FROM v GROUP BY cod_ine, ver)
SELECT cod_ine, nombre, valid_from, valid_to, ver = max(ver) OVER (PARTITION BY cod_ine) AS current FROM r
"""

REVISION_CHANGES_SQL = _BASE + """,
nw AS (SELECT source_file, period, cod_ine, sexo, max(persons) AS new_persons FROM valid
       WHERE revision > 0 GROUP BY source_file, period, cod_ine, sexo),
od AS (SELECT period, cod_ine, sexo, persons AS old_persons FROM (
         SELECT *, row_number() OVER (PARTITION BY period, cod_ine, sexo
                ORDER BY received_at DESC, source_file DESC, persons DESC) AS rn
         FROM valid WHERE revision = 0) WHERE rn = 1)
SELECT nw.source_file AS revised_file, nw.period, nw.cod_ine, nw.sexo, od.old_persons, nw.new_persons,
       nw.new_persons - od.old_persons AS delta
FROM nw LEFT JOIN od ON od.period = nw.period AND od.cod_ine = nw.cod_ine AND od.sexo = nw.sexo
WHERE od.old_persons IS NULL OR od.old_persons <> nw.new_persons
"""

MERGER_IMPACT_SQL = _WALK + ", " + _BASE[len("WITH "):] + _CHAINS + """,
m AS (SELECT c.cod_ine, c.final_cod_ine, r.baja AS last_period,
             (SELECT min(period) FROM per WHERE per.period > r.baja) AS next_period
      FROM chains c JOIN municipios r ON r.cod_ine = c.cod_ine WHERE c.resolved)
SELECT m.cod_ine, m.final_cod_ine, m.last_period, m.next_period, o.population AS dissolved_population,
       b.population AS successor_before, a.population AS successor_after, a.population - b.population AS successor_change
FROM m
LEFT JOIN pop o ON o.cod_ine = m.cod_ine AND o.period = m.last_period
LEFT JOIN pop b ON b.cod_ine = m.final_cod_ine AND b.period = m.last_period
LEFT JOIN pop a ON a.cod_ine = m.final_cod_ine AND a.period = m.next_period
"""

_FIRST_ONLY = _BASE.replace(
    "FROM padron_rows r LEFT JOIN padron_files f ON r.source_file = f.file_name",
    "FROM padron_rows r JOIN padron_files f ON r.source_file = f.file_name AND f.revision = 0",
)

REVISION_EFFECT_SQL = """
WITH rev AS (SELECT CAST(period AS INTEGER) AS period, count(*) AS revised_files FROM padron_files
             WHERE revision > 0 GROUP BY 1),
b AS (""" + _FIRST_ONLY + """
      SELECT period, prov_code, sum(population) AS population_before FROM pop GROUP BY period, prov_code),
a AS (""" + _BASE + """
      SELECT period, prov_code, sum(population) AS population_after FROM pop GROUP BY period, prov_code)
SELECT coalesce(b.period, a.period) AS period, coalesce(b.prov_code, a.prov_code) AS prov_code, rev.revised_files,
       coalesce(b.population_before, 0) AS population_before, coalesce(a.population_after, 0) AS population_after,
       coalesce(a.population_after, 0) - coalesce(b.population_before, 0) AS change
FROM (SELECT * FROM b WHERE period IN (SELECT period FROM rev)) b
FULL OUTER JOIN (SELECT * FROM a WHERE period IN (SELECT period FROM rev)) a
  ON a.period = b.period AND a.prov_code = b.prov_code
JOIN rev ON rev.period = coalesce(b.period, a.period)
"""

MIGRATION_BALANCE_SQL = "WITH RECURSIVE " + _BASE[len("WITH "):] + """,
gone AS (SELECT m.cod_ine, m.sucesor, (SELECT min(period) FROM per WHERE period > m.baja) AS period FROM municipios m WHERE baja IS NOT NULL),
walk AS (
  SELECT cod_ine, period, sucesor AS cur, [cod_ine] AS seen FROM gone WHERE period IS NOT NULL AND sucesor IS NOT NULL
  UNION ALL
  SELECT w.cod_ine, w.period, m.sucesor, list_append(w.seen, w.cur) FROM walk w JOIN municipios m ON m.cod_ine = w.cur
  WHERE m.baja < w.period AND m.sucesor IS NOT NULL AND NOT list_contains(w.seen, w.cur)),
ends AS (SELECT w.cod_ine, w.period, w.cur FROM walk w JOIN municipios m ON m.cod_ine = w.cur AND (m.baja IS NULL OR m.baja >= w.period)
         WHERE NOT list_contains(w.seen, w.cur)),
absorbed AS (SELECT e.cur AS cod_ine, e.period, sum(p.population) AS absorbed FROM ends e JOIN seq USING (period)
             JOIN pop p ON p.cod_ine = e.cod_ine AND p.period = seq.previous_period GROUP BY ALL)
SELECT p.period, p.cod_ine, seq.previous_period, p.population - q.population AS change, coalesce(a.absorbed, 0) AS absorbed,
       p.population - q.population - coalesce(a.absorbed, 0) AS balance
FROM pop p JOIN seq USING (period) JOIN pop q ON q.cod_ine = p.cod_ine AND q.period = seq.previous_period
JOIN municipios m ON m.cod_ine = p.cod_ine AND (m.baja IS NULL OR m.baja >= p.period)
LEFT JOIN absorbed a ON a.cod_ine = p.cod_ine AND a.period = p.period
"""

_FORMS = "unnest(list_transform(string_split(regexp_replace(strip_accents(lower(nfc_normalize(nombre))), ' +', ' ', 'g'), ' / '), lambda f: trim(f)))"
LINK_NAMES_SQL = f"""
WITH names AS (SELECT DISTINCT prov_code, nombre FROM ({STANDARDIZE_ROWS_SQL}) WHERE prov_code IS NOT NULL AND nombre IS NOT NULL),
a AS (SELECT prov_code, nombre, {_FORMS} AS form FROM names), r AS (SELECT prov_code, mun_id, cod_ine, {_FORMS} AS form FROM municipios),
m AS (SELECT prov_code, a.nombre, count(DISTINCT mun_id) AS n, min(cod_ine) AS cod_ine FROM a JOIN r USING (prov_code, form) WHERE form <> '' GROUP BY ALL)
SELECT prov_code, nombre, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN cod_ine END AS cod_ine FROM names LEFT JOIN m USING (prov_code, nombre)
"""

YEARLY_SERIES_SQL = _BASE + """,
s AS (SELECT cod_ine, period, population, lead(period) OVER w AS until, lead(population) OVER w AS reached
      FROM pop WINDOW w AS (PARTITION BY cod_ine ORDER BY period)),
y AS (SELECT *, CAST(unnest(range(period, coalesce(until, period + 1))) AS INTEGER) AS year FROM s)
SELECT year, cod_ine, population + coalesce(CAST(reached - population AS DOUBLE) * (year - period) / (until - period), 0) AS population, year > period AS estimated FROM y
"""

TRAJECTORIES_SQL = _BASE + """,
s AS (SELECT p.*, q.population AS prev FROM pop p JOIN seq USING (period) LEFT JOIN pop q ON q.cod_ine = p.cod_ine AND q.period = seq.previous_period),
f AS (SELECT cod_ine, prov_code, CAST(count(*) AS INTEGER) AS periods, arg_min(population, period) AS first_population, arg_max(population, period) AS last_population,
             (arg_max(population, period) - arg_min(population, period)) / nullif(arg_min(population, period), 0) AS total_change_pct,
             regr_slope(population, period) / nullif(avg(population), 0) AS trend_pct_per_year,
             count(*) FILTER (population < prev) / nullif(count(prev), 0) AS falling_share
      FROM s GROUP BY cod_ine, prov_code HAVING count(*) >= 3)
SELECT *, CASE WHEN total_change_pct <= -0.3 AND trend_pct_per_year < 0 THEN 'emptying' WHEN trend_pct_per_year <= -0.005 THEN 'declining'
               WHEN trend_pct_per_year >= 0.005 THEN 'growing' ELSE 'stable' END AS shape FROM f
"""
