"""Statistics by age group, from the deliveries that split each municipality's count by age.

Each job reads its tables from ``data_dir``; the ``*_SQL`` constants state the same results in SQL
for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import ages
from civicflow.plans import census
from civicflow.sources.catalog import load


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean count per period, municipality, sex and five-year age group."""
    return ages.age_group_counts(load(spark, data_dir, "padron_edades"))


def age_structure_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ageing index and dependency ratio of each municipality per period."""
    return ages.age_structure_indicators(age_group_counts(spark, data_dir))


def reconcile_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities whose counts by age do not add up to their men or women."""
    return ages.reconcile_age_counts(age_group_counts(spark, data_dir), census.effective_counts(spark, data_dir))


def project_population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's population by sex and age group in 2030, from the change between 2020 and 2025."""
    return ages.project_by_age(age_group_counts(spark, data_dir))


def estimate_ages_between_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by age group for 2021 to 2024 that add up to the stated totals."""
    return ages.estimate_between(age_group_counts(spark, data_dir), census.effective_counts(spark, data_dir))


def net_migration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which municipalities gained or lost people of each generation between 2020 and 2025."""
    return ages.net_migration_by_age(age_group_counts(spark, data_dir), census.resolve_successor_chains(spark, data_dir))


# --- The same results as SQL statements (DuckDB dialect, tables registered as views) -----

AGE_GROUP_COUNTS_SQL = r"""
SELECT period, cod_ine, sexo, age_from, max(persons) AS persons FROM (
  SELECT period, split_part(municipio, ' ', 1) AS cod_ine,
         CASE lower(trim(sexo)) WHEN 'hombres' THEN 'Hombres' WHEN 'mujeres' THEN 'Mujeres' END AS sexo,
         TRY_CAST(regexp_extract(edad, '[0-9]+') AS INTEGER) AS age_from,
         CASE WHEN regexp_full_match(trim(poblacion), '[0-9]+') THEN TRY_CAST(trim(poblacion) AS BIGINT)
              WHEN regexp_full_match(trim(poblacion), '[0-9]{1,3}(\.[0-9]{3})+') THEN TRY_CAST(replace(trim(poblacion), '.', '') AS BIGINT) END AS persons
  FROM padron_edades)
WHERE regexp_full_match(cod_ine, '[0-9]{9}') AND sexo IS NOT NULL AND persons IS NOT NULL AND age_from % 5 = 0 AND age_from BETWEEN 0 AND 100
GROUP BY ALL
"""

AGE_STRUCTURE_SQL = f"""
SELECT *, 100.0 * over_64 / nullif(under_15, 0) AS ageing_index,
       100.0 * (under_15 + over_64) / nullif(persons - under_15 - over_64, 0) AS dependency_ratio
FROM (SELECT period, cod_ine, sum(persons) AS persons, coalesce(sum(persons) FILTER (age_from < 15), 0) AS under_15,
             coalesce(sum(persons) FILTER (age_from > 64), 0) AS over_64 FROM ({AGE_GROUP_COUNTS_SQL}) GROUP BY period, cod_ine)
"""

RECONCILE_AGES_SQL = f"""
SELECT a.*, e.persons AS stated,
       CASE WHEN e.persons IS NULL THEN 'not_stated' WHEN age_groups < 21 THEN 'incomplete' ELSE 'mismatch' END AS status
FROM (SELECT period, cod_ine, sexo, sum(persons) AS by_age, CAST(count(*) AS INTEGER) AS age_groups FROM ({AGE_GROUP_COUNTS_SQL}) GROUP BY ALL) a
LEFT JOIN ({census.EFFECTIVE_COUNTS_SQL}) e USING (period, cod_ine, sexo)
WHERE by_age IS DISTINCT FROM e.persons
"""

PROJECT_BY_AGE_SQL = f"""
WITH c AS (SELECT period, substr(cod_ine, 1, 2) AS prov_code, sexo, age_from, sum(persons) AS n FROM ({AGE_GROUP_COUNTS_SQL}) GROUP BY ALL),
k AS (SELECT DISTINCT prov_code, s.sexo, CAST(g.g AS INTEGER) AS age_from FROM c, (VALUES ('Hombres'), ('Mujeres')) s(sexo), range(0, 105, 5) g(g)),
n AS (SELECT k.*, coalesce(a.n, 0) AS old, coalesce(b.n, 0) AS new FROM k
      LEFT JOIN c a ON a.period = 2020 AND a.prov_code = k.prov_code AND a.sexo = k.sexo AND a.age_from = k.age_from
      LEFT JOIN c b ON b.period = 2025 AND b.prov_code = k.prov_code AND b.sexo = k.sexo AND b.age_from = k.age_from),
p AS (SELECT *, CASE WHEN age_from = 100
                     THEN coalesce((lag(new) OVER w + new) * CAST(new AS DOUBLE) / nullif(lag(old) OVER w + old, 0), 0)
                     ELSE coalesce(lag(new) OVER w * CAST(new AS DOUBLE) / nullif(lag(old) OVER w, 0), 0) END AS grown
      FROM n WINDOW w AS (PARTITION BY prov_code, sexo ORDER BY age_from)),
w AS (SELECT prov_code, sum(grown) / nullif(sum(new), 0) AS mothers FROM p WHERE sexo = 'Mujeres' AND age_from BETWEEN 15 AND 40 GROUP BY prov_code)
SELECT prov_code, sexo, age_from, new AS persons_2025, CASE WHEN age_from = 0 THEN new * coalesce(mothers, 0) ELSE grown END AS persons_2030
FROM p JOIN w USING (prov_code)
"""

NET_MIGRATION_SQL = f"""
WITH m AS (SELECT period, coalesce(final_cod_ine, cod_ine) AS cod_ine, sexo, age_from, persons FROM ({AGE_GROUP_COUNTS_SQL})
           LEFT JOIN (SELECT cod_ine, final_cod_ine FROM ({census.SUCCESSOR_CHAINS_SQL}) WHERE resolved) USING (cod_ine)),
a AS (SELECT cod_ine, sexo, least(age_from + 5, 100) AS age_from, sum(persons) AS persons_2020 FROM m WHERE period = 2020 GROUP BY ALL),
b AS (SELECT cod_ine, sexo, age_from, sum(persons) AS persons_2025 FROM m WHERE period = 2025 GROUP BY ALL),
j AS (SELECT cod_ine, sexo, age_from, persons_2020, persons_2025, sum(persons_2020) OVER w AS s20, sum(persons_2025) OVER w AS s25
      FROM a JOIN b USING (cod_ine, sexo, age_from) WINDOW w AS (PARTITION BY sexo, age_from)),
e AS (SELECT *, CASE WHEN s20 = 0 THEN 0 ELSE (2 * persons_2020 * s25 + s20) // (2 * s20) END AS expected FROM j)
SELECT cod_ine, sexo, age_from, persons_2020, persons_2025, expected, persons_2025 - expected AS net_migration FROM e
"""

ESTIMATE_BETWEEN_SQL = f"""
WITH c AS ({AGE_GROUP_COUNTS_SQL}),
k AS (SELECT cod_ine, sexo FROM c WHERE period IN (2020, 2025) GROUP BY ALL HAVING count(DISTINCT period) = 2),
g AS (SELECT k.*, CAST(r.g AS INTEGER) AS age_from, coalesce(a.persons, b.persons, 0) AS a, coalesce(b.persons, a.persons, 0) AS b
      FROM k CROSS JOIN range(0, 105, 5) r(g)
      LEFT JOIN c a ON a.period = 2020 AND a.cod_ine = k.cod_ine AND a.sexo = k.sexo AND a.age_from = r.g
      LEFT JOIN c b ON b.period = 2025 AND b.cod_ine = k.cod_ine AND b.sexo = k.sexo AND b.age_from = r.g),
w AS (SELECT e.period, g.*, e.persons AS stated, (2025 - e.period) * a + (e.period - 2020) * b AS weight
      FROM g JOIN ({census.EFFECTIVE_COUNTS_SQL}) e ON e.cod_ine = g.cod_ine AND e.sexo = g.sexo AND e.period BETWEEN 2021 AND 2024),
t AS (SELECT *, sum(weight) OVER (PARTITION BY period, cod_ine, sexo) AS total FROM w),
s AS (SELECT *, stated * weight // total AS share, stated * weight % total AS rest FROM t WHERE total > 0)
SELECT period, cod_ine, sexo, age_from,
       share + CASE WHEN row_number() OVER (PARTITION BY period, cod_ine, sexo ORDER BY rest DESC, age_from)
                         <= stated - sum(share) OVER (PARTITION BY period, cod_ine, sexo) THEN 1 ELSE 0 END AS persons
FROM s
"""
