"""Secret scans that look at every distinct text once per rule version.

A ledger lists, for each content hash and rule version already scanned, the spans found there.
An update scans only pairs that the ledger lacks; findings are then joined back to every path that
holds, or ever held, the content. All work is in DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import path_exists, run_folder, stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


#: Kinds in the order in which findings at the same place are listed.
BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)
EXTRA_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----", 0, 60),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
RULES = BASE_RULES + EXTRA_RULES

SPANS = "array<struct<start:bigint,end:bigint>>"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the leftmost non-overlapping matches that are long enough.

    The text between the matches and the matches themselves alternate, so positions are running
    sums of their lengths.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    if rule.group:
        sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    else:
        sizes = F.transform(found, F.length)
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), F.arrays_zip(F.transform(found, F.length).alias("match"), sizes.alias("size")),
                       lambda gap, m: F.struct(gap.alias("gap"), m["match"].alias("match"), m["size"].alias("size")))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + m["match"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(m["size"] >= rule.min_chars, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(steps, none, step)["spans"]


def content_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger folder lacks and append it.

    ``versions`` has ``path`` and ``text``: every version of every document, in any order. One row
    of each content is scanned, under the rule versions not yet recorded for it. An update that
    fails appends nothing and can be repeated.
    """
    spark = versions.sparkSession
    keyed = versions.select(content_key(F.col("text")).alias("blob"), F.xxhash64("path").alias("_copy"), "text")
    blobs = keyed.groupBy("blob").agg(F.min("_copy").alias("_copy"))
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    todo = F.array_except(F.array(*(F.lit(rule.key) for rule in rules)), F.coalesce("seen", F.array().cast("array<string>")))
    blobs = blobs.select("blob", "_copy", todo.alias("todo")).where(F.size("todo") > 0)
    texts = keyed.join(blobs, ["blob", "_copy"])
    found = [F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), F.when(
        F.array_contains("todo", rule.key), F.when(F.col("text").rlike(rule.pattern), match_spans(F.col("text"), rule))
        .otherwise(F.array().cast(SPANS))).alias("spans")) for rule in rules]
    scanned = texts.select("blob", F.inline(F.array(*found))).where("spans is not null")
    scanned.write.mode("append").parquet(ledger)


def findings(versions: DataFrame, ledger: str, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` plus ``findings``: ``(start, rank, kind, end)`` by start, then by the order of the
    rules. Contents without a finding have an empty array."""
    spark = versions.sparkSession
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)))
    hits = spark.read.parquet(ledger).where(F.col("rule").isin([rule.key for rule in rules]) & (F.size("spans") > 0))
    spans = hits.select("blob", "kind", F.inline("spans")).distinct()
    listed = F.array_sort(F.collect_list(F.struct("start", order[F.col("kind")].alias("rank"), "kind", "end")))
    by_blob = stored(spans.groupBy(F.col("blob").alias("_blob")).agg(listed.alias("_found")), folder, "findings")
    joined = versions.drop("findings").withColumn("_blob", content_key(F.col("text"))).join(by_blob, "_blob", "left")
    empty = F.array().cast(by_blob.schema["_found"].dataType)
    return joined.withColumn("findings", F.coalesce("_found", empty)).drop("_blob", "_found")


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mask``; overlapping spans are masked once."""
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, f: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), (f["start"] - state["at"]).cast("int"))
        out = F.when(f["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], kept, F.lit(mask)))
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        found, begin, step, lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int"), F.length(text)))))


def scanned_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``findings``, through a new ledger below the shared folder.

    Null and empty texts have none. Copies of a text, and repeated rows, share one scan.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    scan_unseen(docs.select(F.col("doc_id").alias("path"), "text"), f"{folder}/ledger")
    return findings(docs, f"{folder}/ledger", folder)


def document_secrets(docs: DataFrame) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans and all spans.

    Kinds beyond the base ones only add spans.
    """
    found = scanned_documents(docs.select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(span_list(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and other columns stay."""
    found = scanned_documents(docs)
    return found.withColumn("text", masked(F.col("text"), F.col("findings"))).select(docs.columns)
