"""Data-quality audits and lake housekeeping over the replicated source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.loading import LoadRejected
from depotflow.sources.schemas import NATURAL_KEYS, REPLAYED_TABLES, SOFT_DELETE_TABLES, SOURCE_TABLES, schema_of
from depotflow.sources.tables import Sources, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def soft_deleted_rows(src: Sources) -> DataFrame:
    """Rows and soft-deleted rows per table that carries a delete stamp."""
    return _union([src.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                    F.count("ggs_deleted").alias("deleted"))
                   for t in SOFT_DELETE_TABLES])


SOFT_DELETED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(ggs_deleted) AS deleted FROM {t}"
    for t in SOFT_DELETE_TABLES)


def source_key_audit(src: Sources) -> DataFrame:
    """Duplicate and NULL natural keys per source table.

    Keys are counted per value with partial aggregation, so a hot key costs one
    row per task before the shuffle.
    """
    frames = []
    for table, keys in NATURAL_KEYS.items():
        null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        groups = (src.table(table).withColumn("_null", null_part)
                  .groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("n")))
        dup = (F.col("n") > 1) & ~F.col("_null")
        frames.append(groups.agg(
            F.lit(table).alias("table_name"),
            F.count(F.when(dup, True)).alias("dup_keys"),
            F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).alias("dup_rows"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_keys")))
    return _union(frames)


def _key_audit_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nul = " OR ".join(f"{c} IS NULL" for c in keys)
    return (f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE n > 1 AND NOT nk) AS dup_keys, "
            f"coalesce(sum(n) FILTER (WHERE n > 1 AND NOT nk), 0) AS dup_rows, "
            f"coalesce(sum(n) FILTER (WHERE nk), 0) AS null_keys "
            f"FROM (SELECT {k}, ({nul}) AS nk, count(*) AS n FROM {table} GROUP BY ALL)")


SOURCE_KEY_AUDIT_SQL = " UNION ALL ".join(_key_audit_sql(t, k) for t, k in NATURAL_KEYS.items())


def source_dedup(spark: SparkSession, src: Sources, out_root: str) -> DataFrame:
    """Write each replicated table without its exactly replayed rows, and report the counts.

    Rows are equal when every column is equal, NULLs included.  The distinct
    tables land in ``out_root/<table>.parquet``.
    """
    frames = []
    for table in REPLAYED_TABLES:
        path = table_path(out_root, table)
        src.table(table).distinct().write.mode("overwrite").parquet(path)
        rows_out = spark.read.parquet(path).select(F.count(F.lit(1))).scalar()
        frames.append(src.table(table).agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(table).alias("table_name"), "rows_in", rows_out.alias("rows_out"),
            (F.col("rows_in") - rows_out).alias("removed")))
    return _union(frames)


SOURCE_DEDUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS removed"
    for t in REPLAYED_TABLES)


def _schema_matches(actual, declared) -> bool:
    a = {(f.name, f.dataType.simpleString()) for f in actual.fields}
    d = {(f.name, f.dataType.simpleString()) for f in declared.fields}
    return a == d


def source_ingest(spark: SparkSession, root: str, lake_root: str, strict: bool = True) -> DataFrame:
    """Copy every source table into the lake after checking its columns and types.

    The check compares the file's schema with the declared one (names and
    types, order ignored) before any data is read.  With ``strict`` a mismatch
    stops the ingest before anything is written; otherwise failing tables are
    skipped.  Returns one row per table with its row and column counts.
    """
    checks = {}
    for table in SOURCE_TABLES:
        actual = spark.read.parquet(table_path(root, table)).schema
        checks[table] = (actual, _schema_matches(actual, schema_of(table)))
    failed = [t for t, (_, ok) in checks.items() if not ok]
    if failed and strict:
        raise LoadRejected(f"schema mismatch in {failed}; nothing was ingested")
    frames = []
    for table, (actual, ok) in checks.items():
        if ok:
            target = table_path(lake_root, table)
            spark.read.schema(schema_of(table)).parquet(table_path(root, table)) \
                .write.mode("overwrite").parquet(target)
            counted = spark.read.parquet(target)
        else:
            counted = spark.read.parquet(table_path(root, table))
        frames.append(counted.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.lit(len(actual.fields)).cast("int").alias("columns"),
            F.lit(ok).alias("schema_ok")))
    return _union(frames)


SOURCE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns, "
    f"true AS schema_ok"
    for t in SOURCE_TABLES)
