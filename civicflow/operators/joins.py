"""Equi-joins on composite keys where a key with a NULL part never matches.

Spark hashes every row whose key has the same NULL parts to the same shuffle partition. When many
rows have NULL parts (a column missing from a whole delivery, say), one task gets them all. Such
rows can never match, so a further join column, the same number for all complete keys, spreads them
by their contents. Keys compare in their own types, and each side is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def has_map(kind: T.DataType) -> bool:
    """True for maps and anything that holds one: values that Spark can neither order nor hash."""
    if isinstance(kind, T.StructType):
        return any(has_map(f.dataType) for f in kind.fields)
    return isinstance(kind, T.MapType) or (isinstance(kind, T.ArrayType) and has_map(kind.elementType))


def _spread(df: DataFrame, keys: Sequence[str]) -> Column:
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    contents = [F.col(f.name) for f in df.schema.fields if not has_map(f.dataType)]
    return F.when(complete, F.lit(0).cast("long")).otherwise(F.xxhash64(F.spark_partition_id(), *contents))


def join_never_null(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """``left.join(right, keys, how)`` with NULL-part keys never matching and spread out.

    The result has the left columns, then the right columns other than the keys; key
    columns are coalesced from the left, then the right (as a join on column names does).
    """
    keys = list(keys)
    a = left.withColumn("__l_spread", _spread(left, keys))
    b = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns], _spread(right, keys).alias("__r_spread"))
    same = [F.col(k) == F.col(f"__r_{k}") for k in keys] + [F.col("__l_spread") == F.col("__r_spread")]
    out = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if k in keys else F.col(k) for k in left.columns]
    return a.join(b, same, how).select(*out, *[F.col(c) for c in right.columns if c not in keys])
