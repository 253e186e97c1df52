"""Trajectory shapes: growing, stable, declining or emptying municipalities.

Each municipality's population series over all delivered periods is summarised by a few
scale-free features computed in one aggregation per code (first and last population, the
least-squares trend relative to the mean, and the share of falling steps). The shape is a
transparent rule over those features, so the labels are explainable and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.statistics import with_previous_population

# Thresholds of the shape rule: yearly trend relative to the mean population, and the
# overall relative change that counts as emptying.
STABLE_TREND = 0.005
EMPTYING_CHANGE = -0.30
MIN_PERIODS = 3


def trajectory_shapes(effective: DataFrame, files: DataFrame) -> DataFrame:
    """One row per municipality with at least ``MIN_PERIODS`` periods and its shape.

    Shapes: ``emptying`` (lost at least 30% between its first and last period and trends
    down), ``declining`` and ``growing`` (yearly trend beyond 0.5% of its mean population),
    ``stable`` otherwise.
    """
    steps = with_previous_population(effective, files).withColumnRenamed("previous_population", "prev")
    x = F.col("period").cast("double")
    y = F.col("population").cast("double")
    s = steps.groupBy("cod_ine", "prov_code").agg(
        F.count("*").alias("periods"),
        F.min_by("population", "period").alias("first_population"),
        F.max_by("population", "period").alias("last_population"),
        F.avg(y).alias("mean"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.count("prev").alias("steps"),
        F.count(F.when(F.col("population") < F.col("prev"), True)).alias("falls"),
    ).where(F.col("periods") >= MIN_PERIODS)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("periods", "sx", "sy", "sxx", "sxy"))
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    trend = F.when(F.col("mean") > 0, slope / F.col("mean"))
    change = F.when(
        F.col("first_population") > 0,
        (F.col("last_population") - F.col("first_population")) / F.col("first_population"),
    )
    shape = (
        F.when((change <= EMPTYING_CHANGE) & (trend < 0), "emptying")
        .when(trend <= -STABLE_TREND, "declining")
        .when(trend >= STABLE_TREND, "growing")
        .otherwise("stable")
    )
    return s.select(
        "cod_ine",
        "prov_code",
        F.col("periods").cast("int").alias("periods"),
        "first_population",
        "last_population",
        change.alias("total_change_pct"),
        trend.alias("trend_pct_per_year"),
        F.when(F.col("steps") > 0, F.col("falls") / F.col("steps")).alias("falling_share"),
        shape.alias("shape"),
    )
