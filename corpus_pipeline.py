"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``,
including extra ones, and empty input yields empty output. The first stage drops null and empty
texts, and the second removes duplicate rows. A null id, language or source never drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from fleetpulse.llm.fertility import drop_low_quality
from fleetpulse.llm.mixing import mix_documents
from fleetpulse.llm.near_duplicates import drop_near_duplicates
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.queries import read_documents
from fleetpulse.llm.secrets import redact_secrets
from fleetpulse.llm.staging import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or tokenise poorly."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for affected documents."""
    n_chars = expr("if(size(_secrets) > 0, length(text), n_chars)")
    return (
        redact_secrets(docs, name="_secrets")
        .withColumn("n_chars", n_chars)
        .drop("_secrets")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token ids, checksum and position."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, storing each result as Parquet."""

    @stored
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
