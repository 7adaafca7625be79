"""A logistic regression classifier that labels each block of a page as content or boilerplate.

No labelled data is required, because labels are derived from pages with article markup. Each such
page is parsed twice, with and without that markup, so the classifier also generalises to pages
that have none.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse.llm.html_blocks import BLOCK_TYPE, read_examples
from fleetpulse.llm.texts import slice_batches, text_or_empty

# Prior coefficients for the log-odds that a block is content. Each feature ranges from 0 to 1.
PRIOR_WEIGHTS = {
    "bias": -2.5,
    "length": 1.5,
    "link_share": -7.0,
    "is_paragraph": 0.5,
    "is_headline": 2.5,
    "is_notice": -3.0,
    "in_furniture": -16.0,
    "in_article": 3.5,
    "beside_article": -3.0,
    "in_body": 3.5,
}
PRIOR_STRENGTH = 100.0
SAMPLE_PAGES = 1000

# At this many characters, the ``length`` feature saturates and a block is never flagged as a notice.
LONG_BLOCK_CHARS = 200

# Phrases that indicate a legal notice or an advertisement.
NOTICE_PATTERN = (
    r"(?i)©|all rights reserved|uses? cookies|privacy policy|^advertisement|^sponsored"
)

# Total sample weight split across a page's examples. Integers keep sums order-independent.
_WEIGHT_UNITS_PER_PAGE = 1 << 30

_NEWTON_STEPS = 30
_STEP_SIZES = 0.5 ** np.arange(12)


def log_odds(block: Column, weights: Mapping[str, float]) -> Column:
    """Return the log-odds that a block from ``read_blocks`` is content."""
    return sum(
        _feature_column(block, name) * weight for name, weight in weights.items()
    )


def fit_weights(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    prior: Mapping[str, float] = PRIOR_WEIGHTS,
    prior_strength: float = PRIOR_STRENGTH,
) -> dict[str, float]:
    """Fit weights on up to ``sample_pages`` pages, sampled by a hash of ``page_id`` and ``url``.

    Pages are deduplicated by id and URL, and each has a total sample weight of one regardless of
    length. Weights are regularised towards ``prior`` with precision ``prior_strength``, so a
    feature absent from the sample keeps its prior weight. Returns ``prior`` if no sampled page has
    article markup. Only a histogram of the features, rounded to tenths, is collected to the driver.
    """
    block = col("block")
    # Articles also contain share buttons and notices, so markup is an unreliable label for those.
    is_ambiguous = (_feature_column(block, "link_share") > 0.5) | (
        _feature_column(block, "is_notice") == 1
    )
    histogram = (
        _build_training_examples(_sample_pages(pages, sample_pages))
        .where(~(col("is_content") & is_ambiguous))
        .groupBy(
            *(F.round(_feature_column(block, name), 1).alias(name) for name in prior),
            "is_content",
        )
        .agg(F.sum("votes") / _WEIGHT_UNITS_PER_PAGE)
    )
    bins = np.array(sorted(histogram.collect()), float).reshape(-1, len(prior) + 2)
    features = bins[:, :-2]
    labels = bins[:, -2]
    sample_weights = bins[:, -1]
    weights = _fit_logistic_regression(
        features, labels, sample_weights, np.array([*prior.values()]), prior_strength
    )
    return dict(zip(prior, weights.round(4).tolist()))


def _feature_column(block: Column, name: str) -> Column:
    length = F.length(block["text"])
    match name:
        case "bias":
            value = lit(1)
        case "length":
            value = least(length / LONG_BLOCK_CHARS, lit(1.0))
        case "is_notice":
            value = (length < LONG_BLOCK_CHARS) & block["text"].rlike(NOTICE_PATTERN)
        case _:
            value = block[name]
    return value.cast("double")


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Return the HTML of the pages with the smallest hashes. Only sampled HTML is shuffled."""
    key = xxhash64("page_id", "url").alias("key")
    keyed = pages.select(key, text_or_empty("html").alias("text"))
    max_key = (
        keyed.select("key").orderBy("key").limit(sample_size).agg(F.max("key")).scalar()
    )
    return (
        keyed.where(col("key") <= max_key)
        .groupBy("key")
        .agg(F.max("text").alias("text"))
    )


def _build_training_examples(sample: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(f"block {BLOCK_TYPE}, is_content BOOLEAN, votes BIGINT")
    arrow_schema = to_arrow_schema(schema)

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = [
                {
                    "block": block,
                    "is_content": label,
                    "votes": _WEIGHT_UNITS_PER_PAGE // len(examples),
                }
                for examples in map(read_examples, batch["text"].to_pylist())
                for block, label in examples
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return sample.select("text").mapInArrow(extract_examples, schema)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + prior_strength / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (sample_weights * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + prior_strength * np.eye(len(prior)), gradient)
        weights = min(weights - np.outer(_STEP_SIZES, step), key=loss)
    return weights
