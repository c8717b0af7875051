"""Find credentials in texts, scanning each distinct text once for each version of a rule."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A regular expression whose matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        """A short name of all that the rule does, so a changed rule is a new one."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:12]


# In the other two, the least length is part of the pattern: no match can begin within a run that fails.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

LEDGER = "blob string, rules array<string>, found array<struct<rule:string,start:long,end:long>>"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What earlier scans have recorded: the text's address, the rules applied and what they found."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{folder}/scans")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _pieces(rule: Rule) -> Column:
    """For each match of a rule in ``text``: characters before it since the last match, its own, and those of its group."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    pattern = F.lit(rule.pattern)
    group = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    parts = F.arrays_zip(lengths(F.split("text", rule.pattern, -1)).alias("before"),
                         lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("own"), lengths(group).alias("group"))
    cut = F.when(F.rlike("text", pattern), F.filter(parts, lambda p: p["own"].isNotNull()))
    return F.transform(cut, lambda p: F.struct(p["before"].alias("before"), p["own"].alias("own"), (p["group"] >= rule.least).alias("counts")))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Apply to each ``text`` the rules named in its array ``rules``; returns rows of the ledger."""
    key = ["blob", "row"]
    asked = [F.when(F.array_contains("rules", rule.version), F.struct(F.lit(rule.version).alias("rule"), _pieces(rule).alias("parts")))
             for rule in rules]
    by_rule = texts.select(*key, "rules", F.explode(F.array(*asked)).alias("of")).filter("of is not null")
    parts = by_rule.select(*key, "rules", "of.rule", F.posexplode_outer("of.parts").alias("place", "part"))
    # A match ends where all pieces and matches up to it end.
    end = F.expr("sum(part.before + part.own) over (partition by blob, row, rule order by place rows unbounded preceding)")
    span = F.when(F.col("part.counts"), F.struct("rule", (F.col("end") - F.col("part.own")).alias("start"), "end"))
    return (parts.withColumn("end", end).groupBy(*key).agg(F.first("rules").alias("rules"), F.collect_list(span).alias("found"))
            .select("blob", "rules", "found"))


def findings(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """What the given rules have found, by text: ``blob`` and ``found``, only for texts that hold anything."""
    versions = F.array(*[F.lit(rule.version) for rule in rules])
    spans = ledger.select("blob", F.explode("found").alias("span")).withColumn("rank", F.array_position(versions, F.col("span.rule")))
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("rank").cast("int"))
    ordered = F.array_sort(F.collect_set(F.struct("span.start", "rank", "span.end", kind.alias("kind"))))
    return spans.filter("rank > 0").groupBy("blob").agg(
        F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))


def scan_versions(versions: DataFrame, ledger: str, path_cols: list[str], text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in every version of every file: ``path_cols``, ``blob`` and ``found``.

    ``blob`` is the SHA-256 of the text and its address in the ledger kept below
    the folder ``ledger``; ``found`` lists (kind, start, end) in characters, ends
    exclusive, in order of place, then of the rules.  Only texts that a rule has not
    seen are scanned, once however many paths hold them; what they hold is added to
    the ledger and joined back to all paths.  If a run stops before that, the next
    one scans the same texts again.

    A null text counts as empty.  Repeated rows and null paths are kept; other
    columns are ignored.
    """
    spark, run = versions.sparkSession, f"{ledger}/runs/{uuid.uuid4().hex}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = F.struct(*path_cols)
    rows = versions.select(path.alias("path"), F.sha2(text, 256).alias("blob"), F.xxhash64(path).alias("row"), text.alias("text"))
    rows.drop("text").write.parquet(f"{run}/paths")
    paths = spark.read.parquet(f"{run}/paths")

    known = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    asked = F.array_except(F.array(*[F.lit(rule.version) for rule in rules]), F.coalesce("known", F.array().cast("array<string>")))
    # One path stands for all copies of a text, so these neither meet nor travel.  The table's size is known
    # once written: if little is new, Spark sends it to the texts instead of shuffling them.
    (paths.groupBy("blob").agg(F.min("row").alias("row")).join(known, "blob", "left")
     .select("blob", "row", asked.alias("rules")).filter(F.size("rules") > 0).write.parquet(f"{run}/unseen"))
    unseen = spark.read.parquet(f"{run}/unseen")
    texts = rows.select("blob", "row", "text").join(unseen, ["blob", "row"]).dropDuplicates(["blob", "row"])
    scan_texts(texts, rules).write.mode("append").parquet(f"{ledger}/scans")

    # Written first, so that Spark can split the paths of a text with many copies over several tasks.
    findings(read_ledger(spark, ledger), rules).write.parquet(f"{run}/found")
    found = paths.join(spark.read.parquet(f"{run}/found"), "blob", "left")
    return found.select("path.*", "blob", F.coalesce("found", F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("found"))
