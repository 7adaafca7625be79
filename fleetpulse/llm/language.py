"""Compression-based language identification.

Each language gets a raw-content zstandard dictionary of sample text. A document compresses best
with the dictionary of its own language, and the margin over the runner-up is the confidence score.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    substr,
    when,
    xxhash64,
)

from fleetpulse.llm.texts import slice_batches, text_or_empty
from fleetpulse.scale.ranking import top_k

UNDETERMINED = "und"
SAMPLE_TEXTS = 512
DICTIONARY_CHARS = 1 << 17
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02

# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
_CHUNK_BYTES = 1024

# Very short chunks are stored uncompressed with any dictionary. Zero padding forces compression.
_PADDING = bytes(32)

_LEVEL = 6
_MIN_MATCH_BYTES = 4

_LANGUAGE_SCHEMA = "doc_id BIGINT, best_lang STRING, margin DOUBLE"


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    size: int = DICTIONARY_CHARS,
) -> dict[str, bytes]:
    """Build a dictionary of up to ``size`` characters per ``lang``, most frequent language first.

    Each consists of excerpts from up to ``sample_texts`` distinct texts, sampled by hash so that
    duplicates do not affect it. Rows with no label or no letters are ignored. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` labels.
    """
    valid_docs = labelled_docs.select("lang", text_or_empty())
    valid_docs = valid_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    count_cols = count("*").alias("n_rows"), count_distinct(xxhash64("text")).alias(
        "n_texts"
    )
    lang_stats = (
        valid_docs.groupBy("lang").agg(*count_cols).orderBy(desc("n_rows"), "lang")
    )
    counts = {
        row.lang: row.n_texts for row in lang_stats.limit(MAX_LANGUAGES + 1).collect()
    }
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    n_texts = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("lang")
    ]
    excerpt_chars = (size / least(n_texts, lit(sample_texts))).cast("int")
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
    )
    # Downsample to a few times the sample size first to keep the shuffle small.
    downsampled = valid_docs.filter(pmod(xxhash64("text"), n_texts) < 8 * sample_texts)
    excerpts = downsampled.select(
        "lang", substr("text", start, excerpt_chars).alias("text")
    ).distinct()
    sample = top_k(excerpts, "lang", [xxhash64("text"), "text"], sample_texts, "rank")

    contents = {lang: [] for lang in counts}
    for row in sorted(sample.collect(), key=lambda row: row.rank):
        contents[row.lang].append(_normalise(row.text))
    return {lang: b"".join(parts) for lang, parts in contents.items() if parts}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``margin`` and ``lang`` per row, based only on ``text``.

    ``margin``, from 0 to 1, is the fraction of bytes that ``best_lang`` saves over the runner-up;
    ties go to the earlier dictionary. ``lang`` is ``best_lang``, or ``und`` if the margin is below
    ``min_margin``. Both are ``und`` if the text has no letters or ``dictionaries`` is empty.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_build_compressor(content) for content in contents]

        def classify_text(text: str) -> tuple[str, float]:
            if not compressors or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            data = _normalise(text)
            offsets = range(0, len(data), _CHUNK_BYTES)
            chunks = [
                data[offset : offset + _CHUNK_BYTES] + _PADDING for offset in offsets
            ]
            sizes = [
                sum(map(len, map(compressor.compress, chunks)))
                for compressor in compressors
            ]
            smallest, second_smallest = sorted([*sizes, np.inf])[:2]
            return languages[sizes.index(smallest)], 1 - smallest / second_smallest

        for batch in slice_batches(batches):
            best_langs, margins = map(
                list, zip(*map(classify_text, batch["text"].to_pylist()))
            )
            columns = {
                "doc_id": batch["doc_id"],
                "best_lang": best_langs,
                "margin": margins,
            }
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    lang_col = when(col("margin") >= min_margin, col("best_lang")).otherwise(
        UNDETERMINED
    )
    return texts.mapInArrow(classify_batches, _LANGUAGE_SCHEMA).withColumn(
        "lang", lang_col
    )


def _normalise(text: str) -> bytes:
    return f" {text.lower()} ".encode().replace(b"\n", b" ")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=DICTIONARY_CHARS,
        min_match=_MIN_MATCH_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
