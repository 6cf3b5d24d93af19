"""Secrets in every version of every document, each distinct text scanned once for each rule.

A version's text is addressed by its SHA-256 digest. The ledger, a Parquet table, has a row for every
digest and rule version that was scanned, with what was found. A scan reads only texts that the ledger
lacks for some rule, adds its rows, and joins the findings back to all versions with that text. After
a rule changes its version, or new versions arrive, only what is new is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.spans import quoted, spans
from sondage.sources.fs import exists

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like. Raise ``version`` whenever anything else changes."""

    kind: str
    pattern: str
    condition: str = "true"
    marker: str | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", _ASSIGN, f"length(regexp_extract(hit, {quoted(_ASSIGN)}, 2)) >= 12"),
    Rule("access", "AKIA[A-Z0-9]+", "length(hit) >= 18", "contains(text, 'AKIA')"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", marker="contains(text, 'PRIVATE KEY-----')"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", marker="contains(text, 'eyJ')"),
)


def scan_versions(versions: DataFrame, ledger: str, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (a struct of all columns of ``versions`` but the text) and its ``findings``.

    ``findings`` are ``(start, rank, kind, stop)`` structs by start, then by the order of ``rules``; positions count
    characters from 0. ``ledger`` is the folder of the ledger, made on the first scan. Null texts count as empty ones
    and have no findings. Every row is returned, repeated ones too. One scan may write to a ledger at a time.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rest = F.struct(*[F.col(c) for c in versions.columns if c != text_column])
    hashed = versions.select(rest.alias("row"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    blobs = hashed.groupBy("blob").agg(F.first("text").alias("text"))
    if exists(spark, ledger):
        done = spark.read.parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        blobs = blobs.join(done, "blob", "left")
    else:
        blobs = blobs.withColumn("done", F.lit(None).cast("array<string>"))
    current = F.array(*[F.lit(r.key) for r in rules])
    missing = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
    scanned = blobs.withColumn("missing", missing).where("size(missing) > 0").select(
        "blob", "missing",
        *[F.expr(f"case when array_contains(missing, '{r.key}') then {spans('text', r.pattern, r.condition, r.marker)} end").alias(r.key) for r in rules],
    )
    found = F.array(*[F.struct(F.lit(r.key).alias("rule"), F.expr(f"transform(`{r.key}`, s -> struct(s.start, s.stop))").alias("places")) for r in rules])
    scanned.select("blob", F.explode(F.filter(found, lambda f: f.places.isNotNull())).alias("f")).select("blob", "f.*").write.mode("append").parquet(ledger)
    rank = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.key, k)])
    kind = F.create_map(*[F.lit(x) for r in rules for x in (r.key, r.kind)])
    listed = (
        spark.read.parquet(ledger).where(F.col("rule").isin([r.key for r in rules]) & (F.size("places") > 0))
        .select("blob", F.transform("places", lambda p: F.struct(p.start.alias("start"), rank[F.col("rule")].alias("rank"), kind[F.col("rule")].alias("kind"), p.stop.alias("stop"))).alias("places"))
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("findings"))
    )
    none = F.array().cast(listed.schema["findings"].dataType)
    return hashed.select("row", "blob").join(listed, "blob", "left").select("row", F.coalesce("findings", none).alias("findings"))
