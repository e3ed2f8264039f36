"""Named jobs that run each corpus operator on a data directory with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.llm import (
    cascade,
    forest,
    leaks,
    licenses,
    lines,
    packing,
    repeats,
    reputation,
    sharding,
    warc,
)
from doorward.llm.documents import text_of
from doorward.llm.measures import compute_text_metrics
from doorward.llm.tables import END_OF_DOCUMENT_ID, read_table, tokenizer_path
from doorward.session import new_run_dir


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the matching notices, to determine training eligibility."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def jump_shards(spark: SparkSession, data_dir: str, num_shards: int = 8) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, plus its shard if one more is added."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_of()).cast("long") + 1).alias("size"),
        F.crc32(text_of()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_of(F.col("doc_id"), num_shards + 1)
    return sharding.assign_shards(manifest, num_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the item, to prevent test set contamination."""
    return leaks.flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    cleaned = repeats.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read the records back."""
    out_dir = out_dir or new_run_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), out_dir)
    records = warc.read_archive(spark, out_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and a digest of its remaining text."""
    cleaned = lines.drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_of(), 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < cascade.MIN_WORDS) | (
        100 * n_repeat_words > cascade.MAX_REPEAT_PERCENT * n_words
    )
    return (
        cascade.apply_rules(read_table(spark, data_dir, "documents"))
        .withColumn("counts", compute_text_metrics(spark, text_of(), base_metrics))
        .select("doc_id", "counts.*", base_failed.alias("base_failed"), "kept")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from the labels and its site's reputation.

    If ``source`` is a plain name rather than a URL, it is used as the host and the document's language as the path.
    """
    host, folder = reputation.parse_site(F.col("source"))
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return reputation.score_quality(docs, labels, host, F.coalesce(folder, "lang"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its match count at 80% similarity on 5-word shingles."""
    return forest.near_duplicate_classes(read_table(spark, data_dir, "documents"))
