"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``pages.parquet`` (page_id, url, html). Where an operator returns text or token ids, its query
reports a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2

from fleetpulse.llm import sharding
from fleetpulse.llm.block_classifier import fit_weights
from fleetpulse.llm.fertility import evaluate_quality
from fleetpulse.llm.language import UNDETERMINED, fit_dictionaries, identify_language
from fleetpulse.llm.main_text import extract_main_text
from fleetpulse.llm.mixing import draw_mixture
from fleetpulse.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.repeats import remove_repeated_spans
from fleetpulse.llm.secrets import BASE_RULES, scan_secrets
from fleetpulse.llm.spot_signatures import spot_signature_groups
from fleetpulse.llm.staging import materialize
from fleetpulse.llm.vocabularies import count_tokens
from fleetpulse.sources.workspace import create_scratch_dir

NEAR_DUPLICATE_PERCENT = 85
SHARDS = 24
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with a flatter source distribution, one row per draw."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return draw_mixture(count_tokens(docs))


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result and tokeniser fertility metrics."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"rejected_by script n_tokens chars_per_token fallback_share token_entropy".split(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_groups(docs, SimilarityConfig(NEAR_DUPLICATE_PERCENT))


def virtual_slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard``, balanced by bytes, and a position (``slot``) within it."""
    sized_docs = sharding.add_size_and_hash(read_documents(spark, data_dir))
    checksum = expr("crc32(binary(nvl(text, ''))) AS text_crc32")
    records = materialize(
        sized_docs.select("doc_id", "size", "text_hash", checksum), "records"
    )
    slot_map_dir = create_scratch_dir(spark, "slot-maps")
    sharding.plan_slots(records, SHARDS).save(spark, slot_map_dir)
    return sharding.assign_shard_positions(
        records, sharding.SlotMap.load(spark, slot_map_dir)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""

    def format_spans(spans_expr: str) -> Column:
        formatted = expr(
            f"transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return array_join(formatted, ",")

    counts = (
        expr(
            f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        )
        for rule in BASE_RULES
    )
    base_spans = format_spans(f"filter(secrets, s -> s.rule < {len(BASE_RULES)})")
    return scan_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *counts,
        sha2(base_spans, 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def compression_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 80% of the documents.

    ``rejected`` flags predictions whose margin (``score``) is too small to be reliable.
    """
    docs = read_documents(spark, data_dir)
    held_out = expr(f"crc32(binary(string(doc_id))) % {FOLDS} = 0")
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == UNDETERMINED).alias("rejected"),
    )


def spot_signature_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group based on spot signature similarity."""
    return spot_signature_groups(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and hash the remaining text."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a boilerplate classifier trained on the same pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))
