"""Relational building blocks shared by the products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``ROW_NUMBER() = 1``).

    Spark plans this as a per-partition top-1 (``WindowGroupLimit``) before the
    shuffle, so a hot key does not ship all its rows to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_ties_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep every row whose ``order_col`` equals the greatest value of its key.

    Written as an aggregate joined back on the key, so only one value per key
    is shuffled for the maximum; NULL order values never win.
    """
    best = df.groupBy(*[F.col(k).alias(f"_b_{k}") for k in keys]).agg(F.max(order_col).alias("_best"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    joined = df.join(best, cond, "inner")
    return joined.filter(F.col(order_col) == F.col("_best")).select(*df.columns)


def key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key value, with a flag for a NULL key part (NULLs group together)."""
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("rows"), F.max(null_part).alias("null_key")))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups holding more than one row or a NULL key part."""
    g = key_groups(df, keys)
    return g.filter((F.col("rows") > 1) | F.col("null_key"))


def width_violations(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per checked column: how many values exceed its declared width, and the smallest one.

    One pass over ``df``; NULL never violates and blanks count as characters.
    """
    aggs = []
    for name, width in widths.items():
        too_long = F.length(F.col(name)) > width
        aggs += [F.count(F.when(too_long, True)).alias(f"{name}__n"),
                 F.min(F.when(too_long, F.col(name))).alias(f"{name}__x")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(width).cast("int").alias("width"),
                     F.col(f"{name}__n").cast("bigint").alias("violations"),
                     F.col(f"{name}__x").cast("string").alias("example"))
            for name, width in widths.items()]
    return wide.select(F.explode(F.array(*rows)).alias("v")).select("v.*")


def contract_violations(df: DataFrame, widths: dict[str, int], numbers: dict[str, tuple[int, int]]) -> DataFrame:
    """Per checked column: how many values its declared type cannot hold, and the smallest one as text.

    ``widths`` gives the most characters of a text, ``numbers`` the precision and
    scale of a number: at most ``precision - scale`` digits before the point and
    ``scale`` after it.  Texts in a number column count unless they are such a number.
    One pass over ``df``; NULL never violates.
    """
    declared = {name: f"text({width})" for name, width in widths.items()}
    fails = {name: F.length(F.col(name)) > width for name, width in widths.items()}
    for name, (precision, scale) in numbers.items():
        same = F.col(name).try_cast(f"decimal({precision},{scale})").cast("double") == F.col(name).try_cast("double")
        declared[name] = f"number({precision},{scale})"
        fails[name] = F.col(name).isNotNull() & ~F.coalesce(same, F.lit(False))
    counts = [F.count_if(failed).alias(f"{name}__n") for name, failed in fails.items()]
    examples = [F.min(F.when(failed, F.col(name).cast("string"))).alias(f"{name}__x") for name, failed in fails.items()]
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("declared"), F.col(f"{name}__n").alias("violations"),
                     F.col(f"{name}__x").alias("example")) for name, kind in declared.items()]
    return df.agg(*counts, *examples).select(F.inline(F.array(*rows)))
