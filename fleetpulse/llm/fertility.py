"""Text quality filters based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so low-quality text yields short tokens, frequent
byte fallback, or low token entropy. Typical values differ by language and script, so tolerance
bands are fitted to the corpus for each combination.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain as flatten

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    greatest,
    grouping,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetpulse.llm.staging import materialize
from fleetpulse.llm.texts import (
    TokenizedTexts,
    combine_hashes,
    coverage_mask,
    counts_to_offsets,
    ranges,
    slice_bounds,
    text_or_empty,
    window_hashes,
)
from fleetpulse.llm.vocabularies import BytePairEncoder, read_ranks, read_vocabulary
from fleetpulse.scale.skew import join_dimension

REPEAT_WINDOW_WORDS = 5

# Entropy is computed over windows of this many tokens, so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 64

# Unicode scripts that get their own tolerance bands. Digits and punctuation count as Latin.
SCRIPTS = (
    "Latin",
    "Arabic",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Tamil",
    "Thai",
    "Other",
)

_METRICS_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, script STRING, n_tokens BIGINT, chars_per_token DOUBLE,
    fallback_share DOUBLE, token_entropy DOUBLE"""


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric from its median, with a fixed range as the fallback."""

    measure: str
    least_width: float
    fixed: tuple[float, float]
    rejects_low: bool = True
    rejects_high: bool = True


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and vocabularies for quality filtering.

    A band extends ``spreads`` interquartile ranges, and at least ``least_width``, either side of
    the median. It is fitted on the distinct texts that pass the base rules and share the document's
    language and script. With fewer than ``min_texts`` of those, it falls back to the script-level
    band, then to the fixed range. Fitted bands widen for texts under ``steady_tokens`` tokens to
    allow for sampling noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", 0.5, (0.25, 8.0)),
        ToleranceBand("fallback_share", 0.1, (0.0, 0.9), rejects_low=False),
        ToleranceBand("token_entropy", 0.04, (0.6, 1.0), rejects_high=False),
    )
    spreads: float = 3.0
    min_texts: int = 20
    steady_tokens: int = 256
    byte_pair_vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    fallback_vocabulary: str = "piece_bpe_32k.model"


def compute_text_metrics(rules: QualityRules = QualityRules()) -> Column:
    """Return a struct column of counts and fertility metrics for each row's ``text``.

    ``chars_per_token`` uses the multilingual BPE vocabulary. ``n_tokens``, ``fallback_share`` and
    ``token_entropy`` (1 if no token repeats) use the SentencePiece vocabulary. Whitespace is
    ignored, and all numeric metrics are zero for a text with no words.
    """
    ranks = read_ranks(rules.byte_pair_vocabulary)
    model = read_vocabulary(rules.fallback_vocabulary)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe_encoder = BytePairEncoder(ranks)
        sp_processor = sentencepiece.SentencePieceProcessor(model_proto=model)

        def compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
            words = TokenizedTexts(texts)
            unique_words, codes = words.distinct()
            counts = _compute_base_counts(texts, words, unique_words, codes)
            _, lengths = bpe_encoder.encode_words(
                pc.binary_replace_slice(unique_words, 0, 0, " ")
            )
            n_bpe_tokens = words.totals(lengths[codes])
            n_tokens, fallback_share, entropy = _compute_token_metrics(
                sp_processor, words, unique_words, codes
            )
            fertility = {
                "script": _detect_dominant_script(words, unique_words, codes),
                "n_tokens": n_tokens,
                "chars_per_token": counts["word_chars"] / np.maximum(n_bpe_tokens, 1),
                "fallback_share": fallback_share,
                "token_entropy": entropy,
            }
            return pa.record_batch(counts | fertility).to_struct_array()

        for texts in batches:
            yield pa.concat_arrays(
                [compute_batch_metrics(texts[rows]) for rows in slice_bounds(texts)]
            )

    return arrow_udf(compute_metrics, _METRICS_SCHEMA)(text_or_empty())


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text metrics and the filter result for every row, including duplicates.

    The metrics come from ``compute_text_metrics``. ``base_failed`` flags texts that are too short
    or too repetitive. ``rejected_by`` is ``base``, the first metric outside its band, or null, in
    which case ``kept`` is true. The ``lang`` column may be null or missing.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns.

    Rows are materialised with their metrics before the bands are fitted, so text is never shuffled
    and is tokenised only once.
    """
    return (
        _apply_quality_rules(docs, struct("*"), rules)
        .filter("kept")
        .select("carried.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    base_failed_sql = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    metrics = docs.select(
        passthrough_col.alias("carried"),
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang"),
        xxhash64("text").alias("text_hash"),
        compute_text_metrics(rules).alias("measures"),
    )
    metrics = metrics.select("carried", "lang", "text_hash", "measures.*")
    metrics = materialize(
        metrics.withColumn("base_failed", expr(base_failed_sql)), "measured"
    )
    # Rounding bounds the distinct values an exact percentile must track. Duplicates count once.
    rounded_cols = [
        F.round(band.measure, 3).alias(band.measure) for band in rules.bands
    ]
    baseline = metrics.filter("NOT base_failed").select(
        "lang", "script", "text_hash", *rounded_cols
    )
    bands = materialize(_fit_bands(baseline.distinct(), rules), "bands")
    language_bands = bands.filter("NOT pooled").selectExpr(
        "lang", "script", "bands AS own"
    )
    script_bands = bands.filter("pooled").selectExpr("script", "bands AS shared")

    with_bands = join_dimension(metrics, language_bands, ["lang", "script"], "left")
    with_bands = join_dimension(
        with_bands, script_bands, ["script"], "left", key_source=metrics
    )
    outlier_reasons = (
        when(_is_outlier(band, rules), band.measure) for band in rules.bands
    )
    reason = coalesce(when(col("base_failed"), "base"), *outlier_reasons)
    result_cols = reason.isNull().alias("kept"), reason.alias("rejected_by")
    return with_bands.select(*metrics.drop("text_hash").columns, *result_cols)


def _fit_bands(baseline: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit ``bands`` per script and language, and per script with all languages pooled."""

    def fit_band(band: ToleranceBand) -> Column:
        quartiles = percentile(band.measure, [0.25, 0.5, 0.75])
        width = greatest(
            rules.spreads * (quartiles[2] - quartiles[0]), lit(band.least_width)
        )
        return struct(quartiles[1].alias("centre"), width.alias("width")).alias(
            band.measure
        )

    groups = baseline.groupingSets([["script", "lang"], ["script"]], "script", "lang")
    return groups.agg(
        (grouping("lang") == 1).alias("pooled"),
        count("*").alias("n_texts"),
        struct(*map(fit_band, rules.bands)).alias("bands"),
    ).filter(col("n_texts") >= rules.min_texts)


def _is_outlier(band: ToleranceBand, rules: QualityRules) -> Column:
    low, high = band.fixed
    fitted = coalesce("own", "shared")[band.measure]
    centre = coalesce(fitted["centre"], lit((low + high) / 2))
    noise_factor = sqrt(
        greatest(try_divide(lit(rules.steady_tokens), "n_tokens"), lit(1.0))
    )
    width = coalesce(fitted["width"] * noise_factor, lit((high - low) / 2))
    deviation = col(band.measure) - centre
    return ((deviation < -width) & band.rejects_low) | (
        (deviation > width) & band.rejects_high
    )


def _compute_base_counts(
    texts: pa.Array, words: TokenizedTexts, unique_words: pa.Array, codes: np.ndarray
) -> dict[str, np.ndarray]:
    symbol_counts = pc.count_substring_regex(unique_words, "[#*$%&|<>]").to_numpy()
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    row_word_hashes = combine_hashes(
        words.rows.astype(np.uint64), codes.astype(np.uint64)
    )
    ngram_hashes = window_hashes(row_word_hashes, REPEAT_WINDOW_WORDS)[starts]
    _, inverse, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[ngram_counts[inverse] > 1]
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(unique_words).to_numpy()[codes]),
        "n_symbols": words.totals(symbol_counts[codes]),
        "n_dup_lines": np.array(
            [*map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())]
        ),
        "n_repeat_words": words.totals(
            coverage_mask(
                len(codes), repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS
            )
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _detect_dominant_script(
    words: TokenizedTexts, unique_words: pa.Array, codes: np.ndarray
) -> pa.Array:
    """Return each text's most common script, weighting words by their character count."""
    is_non_latin = pc.match_substring_regex(
        unique_words, r"[^\p{Latin}\p{Common}\p{Inherited}]"
    )
    non_latin = unique_words.filter(is_non_latin)
    positions = np.flatnonzero(is_non_latin)
    script_ids = np.zeros(len(unique_words), np.int64)
    script_ids[positions] = len(SCRIPTS) - 1
    for index, name in enumerate(SCRIPTS[1:-1], start=1):
        script_ids[
            positions[
                np.flatnonzero(pc.match_substring_regex(non_latin, rf"\p{{{name}}}"))
            ]
        ] = index
    flat_indices = words.rows * len(SCRIPTS) + script_ids[codes]
    shape = (len(words.counts), len(SCRIPTS))
    char_counts = np.bincount(
        flat_indices, pc.utf8_length(unique_words).to_numpy()[codes], np.prod(shape)
    )
    return pa.array(SCRIPTS).take(char_counts.reshape(shape).argmax(axis=1))


def _compute_token_metrics(
    sp_processor: sentencepiece.SentencePieceProcessor,
    words: TokenizedTexts,
    unique_words: pa.Array,
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token count, byte-fallback share and token entropy."""
    encoded = sp_processor.encode(
        unique_words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
    )
    lengths = np.fromiter(map(len, encoded), np.int64)
    word_token_ids = np.fromiter(flatten.from_iterable(encoded), np.int32)
    ids = word_token_ids[ranges(counts_to_offsets(lengths)[codes], lengths[codes])]
    n_tokens = words.totals(lengths[codes])
    is_byte = (ids >= sp_processor.piece_to_id("<0x00>")) & (
        ids <= sp_processor.piece_to_id("<0xFF>")
    )
    n_bytes = np.diff(
        np.searchsorted(np.flatnonzero(is_byte), counts_to_offsets(n_tokens))
    )
    entropy = np.array(
        [
            *map(
                _mean_normalised_entropy,
                np.split(ids, counts_to_offsets(n_tokens)[1:-1]),
            )
        ]
    )
    return n_tokens, n_bytes / np.maximum(n_tokens, 1), entropy


def _mean_normalised_entropy(ids: np.ndarray) -> float:
    """Return the mean entropy of the windows covering ``ids``, normalised to [0, 1]."""
    width = min(len(ids), ENTROPY_WINDOW_TOKENS)
    if width < 2:
        return 0.0
    prefix_length = (len(ids) - 1) // width * width
    windows = np.sort(
        np.concatenate([ids[:prefix_length], ids[-width:]]).reshape(-1, width)
    )
    is_run_start = np.ones(windows.size + 1, bool)
    is_run_start[:-1].reshape(-1, width)[:, 1:] = windows[:, 1:] != windows[:, :-1]
    run_lengths = np.diff(np.flatnonzero(is_run_start))
    return float(
        1 - (run_lengths * np.log2(run_lengths)).sum() / windows.size / np.log2(width)
    )
