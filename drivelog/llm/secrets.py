"""Secret scans over versioned files, with a ledger of what has been scanned.

Every version of a file is addressed by the SHA-256 of its text. The ledger holds, for each such blob,
the rule versions it was scanned with and what they found. A scan reads only blobs that some current
rule version has not seen, each once however many paths share it, adds them to the ledger, and joins
the findings back to all paths. Matching and positions are column functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.llm.rows import whole
from drivelog.plans.staging import stage

ENTRY = "blob string, rules array<string>, spans array<struct<kind: string, version: int, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``least`` characters.

    Matches are leftmost and do not overlap; one that is too short still uses up its text. A changed
    rule needs a new ``version``, which makes it scan every blob again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)


def _matches(text: Column, rule: Rule) -> Column:
    """Each match with the length of the text between it and the match before."""
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("checked"))
    return F.transform(F.filter(lengths, lambda x: x["size"].isNotNull()), lambda x, i: F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), i.alias("nth"), x["gap"].alias("gap"),
        x["size"].alias("size"), (x["checked"] >= rule.least).alias("counts")))


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger entries of ``blobs``, which have ``blob``, ``text`` and the labels of the rules ``due``."""
    none = _matches(F.lit(""), rules[0])
    found = F.flatten(F.array(*[
        F.when(F.array_contains("due", r.label) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r))
        .otherwise(none) for r in rules]))
    raw = stage(blobs.select("blob", "due", F.explode_outer(found).alias("m")).select("blob", "due", "m.*"),
                "secret-matches")
    w = Window.partitionBy("blob", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(w).cast("long")
    span = F.struct("kind", "version", (F.col("end") - F.col("size")).cast("long").alias("start"), "end")
    return (raw.withColumn("end", end).groupBy("blob")
            .agg(F.first("due").alias("rules"), F.collect_list(F.when(F.col("counts"), span)).alias("spans")))


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings of ``rules`` in every row of ``versions``, scanning only what ``ledger`` lacks.

    ``versions`` has ``text`` and any columns that say where it was; ``ledger`` is a folder, made when
    missing, to which one run at a time appends. Returns ``version`` (the row without its text), ``blob``
    and ``spans``, an array of ``start``, ``order`` (the rule's place in ``rules``), ``kind`` and ``end``, sorted;
    positions count code points, and the end is exclusive. A null text is an empty one. Repeated rows
    each get the same findings. An empty table gives an empty result.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], ENTRY).write.mode("append").parquet(ledger)
    text = F.coalesce("text", F.lit(""))
    blob = F.sha2(text, 256).alias("blob")
    labels = F.array(*[F.lit(r.label) for r in rules])
    # The first text of each blob is taken within each task before anything is shuffled.
    texts = versions.select(blob, text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    entries = spark.read.schema(ENTRY).parquet(ledger)
    seen = entries.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    due = F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>")))
    fresh = texts.join(seen, "blob", "left").select("blob", "text", due.alias("due")).filter(F.size("due") > 0)
    _scan(fresh, rules).write.mode("append").parquet(ledger)

    order = F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.label, i)]),
                         F.concat_ws("@", "s.kind", "s.version"))
    found = (spark.read.schema(ENTRY).parquet(ledger).select("blob", F.explode("spans").alias("s"))
             .select("blob", F.struct("s.start", order.alias("order"), "s.kind", "s.end").alias("span"))
             .filter(F.col("span.order").isNotNull())
             .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans")))
    # A written table leaves Spark free to split a blob that very many paths share.
    found = stage(found, "secret-findings")
    where = versions.select(whole(versions.drop("text"), "version"), blob)
    empty = F.array().cast("array<struct<start: long, order: int, kind: string, end: long>>")
    return where.join(found, "blob", "left").select("version", "blob", F.coalesce("spans", empty).alias("spans"))
