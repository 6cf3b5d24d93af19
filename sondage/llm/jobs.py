"""The operators applied to the tables of a data folder, each to every row and every whole text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.llm.benchmark_leaks import benchmark_leaks
from sondage.llm.byte_pairs import decode_ids, encode_texts
from sondage.llm.common_lines import drop_common_lines
from sondage.llm.compression_quality import fit_quality, score_quality
from sondage.llm.license_notices import license_notices
from sondage.llm.near_duplicates import near_duplicates
from sondage.llm.packing import pack_documents
from sondage.llm.personal_data import personal_data
from sondage.llm.quality_rules import quality_rules
from sondage.llm.secret_ledger import scan_versions
from sondage.llm.token_files import read_token_files, token_checksums, write_token_files
from sondage.llm.whitening import whiten
from sondage.sources.tables import read_table, run_dir


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _listed(findings: str, kinds: tuple[str, ...] = ()) -> str:
    """SQL for ``kind:start:stop`` of findings, joined by commas; of the given kinds only, if any."""
    names = ", ".join(f"'{k}'" for k in kinds)
    own = f"filter({findings}, f -> f.kind in ({names}))" if kinds else findings
    return f"array_join(transform({own}, f -> concat_ws(':', f.kind, f.start, f.stop)), ',')"


def _counted(findings: str, kind: str) -> str:
    return f"cast(size(filter({findings}, f -> f.kind = '{kind}')) as long) as n_{kind}"


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into compressed token files, and return each one's place and checksum as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    return read_token_files(spark, path, token_checksums, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", "doc_id")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses when lines found in ten documents or more go, and a digest of the rest."""
    out = drop_common_lines(read_table(spark, data_dir, "documents"), least_documents=10)
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in the documents, scanned through a new ledger."""
    out = scan_versions(read_table(spark, data_dir, "documents"), run_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")
    return out.selectExpr(
        "row.doc_id", *[_counted("findings", k) for k in base],
        f"sha2({_listed('findings', base)}, 256) as base_sha256", f"{_listed('findings')} as spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document: the licences named, and each notice with its likeness to a template."""
    out = license_notices(read_table(spark, data_dir, "documents"))
    return out.selectExpr("row.doc_id", "array_join(array_sort(array_distinct(notices.license)), ',') as licenses", "notices")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of good quality. Every fifth document, by a checksum of its id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = fit_quality(docs, labels)
    scored = score_quality(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers and other personal data in the documents."""
    base = ("email", "ip", "card", "phone")
    return personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", *[_counted("findings", k) for k in base],
        f"sha2({_listed('findings', base)}, 256) as base_sha256", f"{_listed('findings')} as spans", "findings.score as scores",
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles, one of each group kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, percent=80)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    return quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken"
    )


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into byte-pair tokens and decode them again, with a digest of the ids and of the text that comes back."""
    path = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    coded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return decode_ids(coded, path).selectExpr(
        "row.row.doc_id", "cast(size(row.ids) as long) as n_tokens",
        "sha2(array_join(cast(row.ids as array<string>), ','), 256) as ids_sha256", "sha2(text, 256) as decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 16 main directions, each scaled to unit variance. A deviation too large for a long is null."""
    out = whiten(read_table(spark, data_dir, "embeddings"))
    return out.selectExpr("row.vec_id", "component", "n", "try_cast(deviation as long) as deviation", "whitened", "explained", "identity_error")
