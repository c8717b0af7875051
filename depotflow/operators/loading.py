"""Incremental fact loads: watermark control table, keyed upsert and pre-write checks.

A load reads the stored watermark of its object, keeps the product rows
changed since the watermark less an overlap, checks the batch and merges it
into the fact.  A fact is stored in parts, each named by a rule over the key
columns, for example blocks of preparation numbers.  A load merges and writes
only the parts that its batch touches, below a folder of its own; the other
parts keep their files.  Only then is a control row appended that names the new
watermark and the parts written.  The fact is the newest committed folder of
every part, so a run that stops before the control row changes nothing, and
rerunning replays harmlessly.  One load of an object runs at a time.

Storage is plain Parquet under one shared root, so it needs no table format
that supports ``MERGE``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from depotflow.operators.relational import contract_violations
from depotflow.operators.windows import changed_since


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _run_id() -> str:
    return f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class LoadRejected(Exception):
    """A batch failed its checks; nothing was written to the fact or the control table."""


# One row for each committed load; ``whole`` marks rebuilds, which replace all earlier parts.
CONTROL_SCHEMA = (
    "object string, number long, last_update timestamp_ntz, run_id string, whole boolean, "
    "parts array<struct<part:string,rows:long>>, committed_at timestamp_ntz")


@dataclass
class LoadState:
    """The last committed load of an object, and for each part of its fact the run that wrote it and its rows."""

    watermark: datetime | None = None
    number: int = 0
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


class ControlTable:
    """Append-only control table: one row per committed load of an object.

    Appends go through Spark's file commit protocol, so a row is either fully
    there or absent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(CONTROL_SCHEMA).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], CONTROL_SCHEMA)

    def state(self, name: str) -> LoadState:
        """What the fact consists of now; one small row for each of its parts reaches the driver."""
        rows = self._rows().filter(F.col("object") == name)
        rebuilt = rows.filter("whole").select(F.coalesce(F.max("number"), F.lit(0))).scalar()
        newest = (rows.filter(F.col("number") >= rebuilt).select("*", F.explode_outer("parts").alias("of")).groupBy("of.part")
                  .agg(F.max_by(F.struct("number", "last_update", "run_id", "of.rows"), "number").alias("last")).collect())
        if not newest:
            return LoadState()
        last = max((r["last"] for r in newest), key=lambda r: r["number"])
        return LoadState(last["last_update"], last["number"], {r["part"]: (r["last"]["run_id"], r["last"]["rows"])
                                                               for r in newest if r["part"] is not None and r["last"]["rows"]})

    def commit(self, name: str, before: LoadState, last_update: datetime | None, run_id: str, parts: dict[str, int],
               whole: bool = False) -> None:
        row = (name, before.number + 1, last_update, run_id, whole, [*parts.items()], _now())
        self.spark.createDataFrame([row], CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def null_safe_anti(fact: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Fact rows whose key is absent from the batch (keys compared null-safely)."""
    bk = batch.select(*[F.col(k).alias(f"_bk_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [fact[k].eqNullSafe(bk[f"_bk_{k}"]) for k in keys])
    return fact.join(bk, cond, "left_anti")


def upsert(fact: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``MERGE``: batch rows replace fact rows with the same key and are inserted otherwise.

    Nothing is deleted.  Written as an anti-join plus union, so the fact side is
    only shuffled on its key and never compared row by row.
    """
    return null_safe_anti(fact, batch, keys).unionByName(batch.select(*fact.columns))


def batch_summary(batch: DataFrame, keys: list[str], not_null: list[str], ts_col: str | None = None):
    """One pass over a batch: rows, NULL-key rows, whether a key repeats, and the latest change time.

    Keys are counted with partial aggregation, so the pass shuffles one row per
    key and task, and only a single summary row reaches the driver.
    """
    nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in not_null]) if not_null else F.lit(False)
    per_key = batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(nulls).alias("_null"),
        (F.max(ts_col) if ts_col else F.lit(None)).alias("_ts"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_per_key"),
        F.max("_ts").alias("ts")).collect()[0]


def check_batch(batch: DataFrame, keys: list[str], not_null: list[str], summary=None) -> None:
    """Reject a batch with a repeated key or a NULL in a required key column."""
    stats = summary if summary is not None else batch_summary(batch, keys, not_null)
    if stats["null_keys"] or stats["max_per_key"] > 1:
        raise LoadRejected(f"batch has {stats['null_keys']} NULL key rows and "
                           f"{'repeated' if stats['max_per_key'] > 1 else 'no repeated'} keys over {keys}")


def check_contract(batch: DataFrame, widths: dict[str, int], numbers: dict[str, tuple[int, int]]) -> None:
    """Reject a batch with a text wider, or a number larger or finer, than its column declares."""
    bad = contract_violations(batch, widths, numbers).filter(F.col("violations") > 0).collect()
    if bad:
        raise LoadRejected("values exceed their declared type: " + ", ".join(
            f"{r.column_name} {r.declared} ({r.violations}, e.g. {r.example!r})" for r in bad))


@dataclass
class LoadResult:
    fact: DataFrame
    watermark: datetime | None
    batch_rows: int
    fact_rows: int
    fact_path: str | None = None

    @property
    def status(self) -> str:
        """A one-line summary for schedulers and logs."""
        if self.batch_rows == 0:
            return f"no changed rows; watermark kept at {self.watermark}"
        rows = "rows" if self.batch_rows < 0 else f"{self.batch_rows} rows"
        return f"loaded {rows} into {self.fact_path}; watermark {self.watermark}"


@dataclass(frozen=True)
class Layout:
    """How a fact is stored: ``part`` is an SQL expression that names the part of a row.

    It may only use columns that the fact's key determines, so that a key never
    changes its part.  ``sort`` lists the columns that a part's files are sorted by,
    so that readers who filter on them skip data.
    """

    part: str = "'all'"
    sort: tuple[str, ...] = ()


def part_name(rule: str) -> Column:
    """The name that an SQL expression gives the part of a row, as letters, digits and dashes; 'none' for NULL."""
    return F.coalesce(F.regexp_replace(F.expr(rule).cast("string"), "[^A-Za-z0-9-]", "-"), F.lit("none"))


class FactStore:
    """Parquet facts in parts, and their control table, below one shared root."""

    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, Layout] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.control = ControlTable(spark, f"{self.root}/loads")
        self.layouts = dict(layouts or {})

    def _part(self, name: str) -> Column:
        return part_name(self.layouts.get(name, Layout()).part)

    def _read(self, name: str, schema: StructType, parts: dict[str, tuple[str, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*[f"{self.root}/facts/{name}/{run}/_part={part}" for part, (run, _) in parts.items()])

    def current(self, name: str, like: DataFrame) -> DataFrame:
        return self._read(name, like.schema, self.control.state(name).parts)

    def stage(self, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Compute rows once: write them below the root and read them again."""
        path = f"{self.root}/staging/{run_id or _run_id()}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, name: str, rows: DataFrame, run_id: str) -> dict[str, int]:
        """Write rows in their parts below the run's folder; large parts are split over several tasks.  Returns their rows."""
        path, order = f"{self.root}/facts/{name}/{run_id}", ["_part", *self.layouts.get(name, Layout()).sort]
        rows = rows.withColumn("_part", self._part(name))
        rows.hint("rebalance", "_part").sortWithinPartitions(*order).write.partitionBy("_part").parquet(path)
        written = self.spark.read.schema(StructType(rows.schema.fields[:-1]).add("_part", StringType())).parquet(path)
        return {r["_part"]: r["count"] for r in written.groupBy("_part").count().collect()}

    def merge(self, name: str, state: LoadState, batch: DataFrame, keys: list[str], run_id: str, watermark: datetime | None,
              affected: DataFrame | None = None) -> LoadState:
        """Upsert ``batch`` in the parts that it touches, and commit; fact rows with a key in ``affected`` go as well."""
        parts = batch.select(self._part(name))
        if affected is not None:
            parts = parts.union(affected.select(self._part(name)))
        touched = {r[0] for r in parts.distinct().collect()}
        old = self._read(name, batch.schema, {part: of for part, of in state.parts.items() if part in touched})
        if affected is not None:
            old = null_safe_anti(old, affected, keys)
        if touched.isdisjoint(state.parts):  # nothing to replace
            rows = batch
        else:
            rows = upsert(old, batch, keys) if affected is None else old.unionByName(batch)
        written = self._write(name, rows, run_id)
        self.control.commit(name, state, watermark, run_id, dict.fromkeys(touched, 0) | written)
        kept = {part: of for part, of in state.parts.items() if part not in touched}
        return LoadState(watermark, state.number + 1, kept | {part: (run_id, rows) for part, rows in written.items()})

    def _result(self, name: str, schema: StructType, state: LoadState, batch_rows: int, run_id: str | None = None) -> LoadResult:
        path = f"{self.root}/facts/{name}/{run_id}" if run_id else None
        return LoadResult(self._read(name, schema, state.parts), state.watermark, batch_rows, state.rows, path)

    def incremental_load(self, name: str, product: DataFrame, ts_col: str, keys: list[str],
                         not_null: list[str], overlap_hours: int = 4,
                         widths: dict[str, int] | None = None, numbers: dict[str, tuple[int, int]] | None = None) -> LoadResult:
        """Upsert product rows changed since the stored watermark less the overlap.

        The batch is materialized once, then checked, merged and written; the
        watermark is advanced to ``max(old, max change time of the batch)`` only
        after the fact is written, and an empty batch keeps it.
        """
        run_id, state = _run_id(), self.control.state(name)
        batch = self.stage(changed_since(product, ts_col, state.watermark, overlap_hours), run_id)
        summary = batch_summary(batch, keys, not_null, ts_col)
        check_batch(batch, keys, not_null, summary)
        if widths or numbers:
            check_contract(batch, widths or {}, numbers or {})
        if summary["rows"] == 0:
            return self._result(name, product.schema, state, 0)
        mark = summary["ts"] if state.watermark is None else max(state.watermark, summary["ts"])
        after = self.merge(name, state, batch, keys, run_id, mark)
        return self._result(name, product.schema, after, summary["rows"], run_id)

    def full_rebuild(self, name: str, product: DataFrame, ts_col: str) -> LoadResult:
        """Replace the fact with the whole product and reset the watermark to its latest change."""
        run_id, state = _run_id(), self.control.state(name)
        written = {part: (run_id, rows) for part, rows in self._write(name, product, run_id).items()}
        fact = self._read(name, product.schema, written)
        mark = fact.agg(F.max(ts_col)).first()[0] if written else state.watermark
        self.control.commit(name, state, mark, run_id, {part: rows for part, (_, rows) in written.items()}, whole=True)
        after = LoadState(mark, state.number + 1, written)
        return self._result(name, product.schema, after, after.rows, run_id)


def merge_rows(store: FactStore, name: str, rows: DataFrame, keys: list[str], ts_col: str) -> LoadResult:
    """Upsert ``rows`` by ``keys`` into fact ``name`` with no watermark filter (a stream's micro-batch)."""
    return replace_keys(store, name, rows, None, keys, ts_col, check_keys=keys)


def replace_keys(store: FactStore, name: str, rows: DataFrame, affected: DataFrame | None, keys: list[str],
                 ts_col: str, check_keys: list[str] | None = None) -> LoadResult:
    """Replace every fact row whose ``keys`` appear in ``affected`` (by default in ``rows``) by ``rows``.

    Used when a change can add, alter or remove several fact rows of one
    entity (for example all billing rows of a preparation): the entity's rows
    are recomputed as a whole and swapped in.  The fact's parts must follow from
    ``keys``.  Committed in the control table like a load.
    """
    run_id, state = _run_id(), store.control.state(name)
    batch = store.stage(rows, run_id)
    if check_keys:
        check_batch(batch, check_keys, check_keys)
    affected = None if affected is None else affected.select(*keys).distinct()
    marks = [mark for mark in (state.watermark, batch.agg(F.max(ts_col)).first()[0]) if mark is not None]
    after = store.merge(name, state, batch, keys, run_id, max(marks, default=None), affected)
    return store._result(name, rows.schema, after, -1, run_id)
