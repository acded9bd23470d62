"""Secret scanning with an incremental ledger of text contents.

Every version of a text is addressed by the hash of its content. A ledger remembers which contents were
scanned with which version of each rule, so a scan reads only contents and rules that have not met, and
its findings are joined back to every document that holds the content. All work is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.llm.stored import new_folder, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?s:.{0,20000}?)-----END [A-Z ]{0,40}PRIVATE KEY-----)?", 0, 1, version=2),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
)

#: The kinds that a scan must always report; further rules only add findings.
BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[redacted]"


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule in order, each with the text before it, so that positions add up."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.transform(F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"), value.alias("value")),
                         lambda x: F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"),
                                            F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("size"),
                                            (F.length(x["value"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), pieces)


def scan_contents(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in ``contents`` (``blob``, ``text``, ``due``: the rule keys to apply) as character ranges."""
    empty = F.array().cast("array<struct<kind:string,rule:string,gap:int,size:int,counts:boolean>>")
    parts = [F.coalesce(F.when(F.array_contains("due", r.key), _matches(F.col("text"), r)), empty) for r in rules]
    rows = contents.select("blob", F.explode(F.array(*parts)).alias("matches")).select("blob", F.posexplode("matches").alias("n", "m"))
    before = "sum(m.gap + coalesce(m.size, 0)) OVER (PARTITION BY blob, m.rule ORDER BY n)"
    return (rows.selectExpr("blob", "m.kind AS kind", "m.rule AS rule", f"{before} AS end", "m.size AS size", "m.counts AS counts")
            .filter("counts").selectExpr("blob", "kind", "rule", "end - size AS start", "end"))


class SecretLedger:
    """Contents scanned so far and what was found in them, kept in a folder of the shared store."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def scanned(self) -> DataFrame:
        return self._table("scanned", "blob string, rule string").distinct()

    def findings(self) -> DataFrame:
        return self._table("findings", "blob string, kind string, rule string, start long, end long").distinct()

    def update(self, texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan the contents of ``texts`` (column ``text``) for the rules they have not met.

        Findings are written before the note that a content was scanned: a run that breaks off between
        the two scans again, and equal findings count once.
        """
        contents = (texts.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
                    .groupBy("blob").agg(F.first("text").alias("text")))
        wanted = F.array(*(F.lit(r.key) for r in rules))
        met = self.scanned().groupBy("blob").agg(F.collect_set("rule").alias("met"))
        due = (contents.join(met, "blob", "left")
               .withColumn("due", F.array_except(wanted, F.coalesce("met", F.array().cast("array<string>"))))
               .filter(F.size("due") > 0))
        scan_contents(due, rules).write.mode("append").parquet(f"{self.folder}/findings")
        (texts.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")).distinct()
         .select("blob", F.explode(wanted).alias("rule")).join(self.scanned(), ["blob", "rule"], "left_anti")
         .write.mode("append").parquet(f"{self.folder}/scanned"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_secrets(documents: DataFrame, ledger: SecretLedger | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every whole text of ``documents`` (``doc_id``, ``text``; more is ignored).

    Returns per row ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (the
    hash of the list of those spans) and ``spans`` (all spans as ``kind:start:end``, in characters, end
    exclusive, by start and then by the order of the rules). Null and empty texts hold nothing. Without a
    ``ledger`` a new one is begun, so that everything is scanned.
    """
    spark = documents.sparkSession
    ledger = ledger or SecretLedger(spark, new_folder(spark, "secret-ledger"))
    ledger.update(documents, rules)
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    current = F.col("rule").isin([r.key for r in rules])
    found = (ledger.findings().filter(current).groupBy("blob")
             .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("found")))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    counts = [F.expr(f"CAST(size(filter(found, x -> x.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE_KINDS]
    per_blob = found.select("blob", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
    return (documents.select(F.col("doc_id").cast("long"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
            .join(per_blob, "blob", "left")
            .select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                    F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def _spans(text: Column, rule: Rule) -> Column:
    """Character ranges (``start``, ``end``) of all secrets that a rule finds in ``text``."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def after(seen: Column, m: Column) -> Column:
        start = seen["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        own = F.when(m["counts"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], own).alias("spans"))
    return F.coalesce(F.aggregate(_matches(text, rule), none, after)["spans"], none["spans"])


def _without(text: Column, spans: Column) -> Column:
    """``text`` with the sorted character ranges ``spans`` cut out; ranges that overlap become one mark."""
    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(done["out"], gap, F.lit(REDACTED))).otherwise(done["out"]).alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut, rest)


def redact(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by a mark; matches too short to be one stay as they are.

    All rules look at the original text. What they find is cut out once, and ranges that overlap become one mark.
    """
    spans = F.array_sort(F.concat(*(_spans(text, r) for r in rules)))
    return F.when(text.rlike("|".join(f"(?:{r.pattern})" for r in rules)), _without(text, spans)).otherwise(text)


def redact_documents(documents: DataFrame, ledger: SecretLedger | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by a mark, as ``redact`` does; other columns stay as they are.

    Only contents and rules that the ``ledger`` has not met are scanned, and each content once. Without a ledger a new one
    is begun. Contents that hold secrets are few beside all texts, so their places are stored: Spark then knows their size
    and need not move the texts to join them.
    """
    spark = documents.sparkSession
    ledger = ledger or SecretLedger(spark, new_folder(spark, "secret-ledger"))
    ledger.update(documents, rules)
    span = F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    found = stored(ledger.findings().filter(F.col("rule").isin([r.key for r in rules])).groupBy("blob")
                   .agg(F.array_sort(F.collect_list(span)).alias("secret_spans")), "secret-places")
    text = F.when(F.col("secret_spans").isNotNull(), _without(F.col("text"), F.col("secret_spans"))).otherwise(F.col("text"))
    return (documents.withColumn("blob_of_text", F.sha2(F.coalesce("text", F.lit("")), 256))
            .join(found.withColumnRenamed("blob", "blob_of_text"), "blob_of_text", "left")
            .withColumn("text", text).select(*documents.columns))
