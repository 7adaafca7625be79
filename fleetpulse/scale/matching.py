"""Substring and fuzzy matching between two tables, using equi-joins to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from fleetpulse.functions.text import contains_term, char_ngrams
from fleetpulse.scale.ranking import top_k
from fleetpulse.scale.skew import join_dimension, with_accurate_size, prefilter_by_keys
from fleetpulse.sources.workspace import materialize

ANCHOR_LENGTHS = (8, 5, 3, 1)


def match_terms(
    terms_df: DataFrame,
    term_col: str,
    texts_df: DataFrame,
    text_col: str,
    within: Sequence[str] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Return the distinct (term, text) pairs that satisfy ``contains_term``.

    A text can contain a term only if it contains the term's anchor, a short substring that may
    include ``_`` wildcards. Texts are indexed by their n-grams under each anchor's wildcard mask,
    joined to the anchors, and then checked against the full term. The ``within`` columns are
    additional join keys.
    """
    normalize = lower if ignore_case else col
    anchored_df = with_accurate_size(
        terms_df.select(*within, term_col).dropna().distinct(), "terms"
    ).withColumn("_anchor", extract_term_anchor(normalize(term_col)))
    # Anchors of n characters have at most 2 ** n wildcard masks, so fewer than 300 are collected.
    masks = anchored_df.agg(
        collect_set(regexp_replace("_anchor", "[^_]", "x"))
    ).first()[0]
    ngrams = [
        _masked_substrings(normalize(text_col), mask) for mask in sorted(masks) if mask
    ]
    anchors = array_distinct(concat(array(lit("")), *ngrams))
    distinct_texts_df = texts_df.select(*within, text_col).dropna().distinct()
    indexed_df = distinct_texts_df.withColumn("_anchor", explode(anchors))
    return (
        join_dimension(indexed_df, anchored_df, [*within, "_anchor"])
        .filter(contains_term(col(text_col), col(term_col), ignore_case))
        .select(*within, term_col, text_col)
    )


def find_fuzzy_matches(
    words_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    """Find the top ``k`` candidates per ``word`` whose ``spelling`` is within edit distance 1.

    Returns ``word``, ``candidate``, ``distance`` and ``rank``, ranked by distance, then candidate.
    Both sides are expanded into join keys with at most one wildcard, so equal keys always mean a
    match. Only the top ``k`` candidates per join key can appear in any word's result, so the rest
    are pruned before the join.
    """
    spelling, word = col("spelling"), col("word")
    candidate_keys = concat(
        array(_exact_key(spelling)), _edit_each_position(spelling, _substitution_key)
    )
    word_keys = concat(
        array(_exact_key(word), _wildcard_key(word, lit(""))),
        *(
            _edit_each_position(word, edit_fn)
            for edit_fn in (_substitution_key, _insertion_key, _deletion_key)
        ),
    )
    # Materialize, as Spark's size estimate ignores that each word explodes into dozens of rows.
    word_keys_df = materialize(
        words_df.select("word", explode(word_keys).alias("form")), "forms"
    )
    max_word_length = word_keys_df.agg(F.max(F.length(word))).scalar()
    eligible_df = candidates_df.filter(F.length(spelling) <= max_word_length + 1)
    candidate_keys_df = eligible_df.select(
        "candidate", "spelling", explode(candidate_keys).alias("form")
    )
    pruned_df = top_k(
        prefilter_by_keys(candidate_keys_df, word_keys_df, "form"),
        "form",
        ["candidate"],
        k,
        "rank",
    )
    matches_df = (
        word_keys_df.join(pruned_df.hint("merge"), "form")
        .select("word", "candidate", (word != spelling).cast("int").alias("distance"))
        .distinct()
    )
    return top_k(matches_df, "word", ["distance", "candidate"], k, "rank")


def extract_term_anchor(term: Column) -> Column:
    """Return the segment suffix of ``term`` with the most literals, then the fewest wildcards.

    Suffixes are the most selective part of a term, as in ``model x1`` or ``model _a``.
    """

    def score_suffix(segment: Column) -> Column:
        valid_lengths = [
            when(F.length(segment) >= length, length) for length in ANCHOR_LENGTHS
        ]
        suffix = right(segment, coalesce(*valid_lengths, lit(0)))
        return struct(
            F.length(translate(suffix, "_", "")), -F.length(suffix), suffix.alias("end")
        )

    segments = concat(split(term, r"[%\\]"), split(term, r"[%_\\]"))
    return array_max(transform(segments, score_suffix))["end"]


def _masked_substrings(text: Column, mask: str) -> Column:
    """Return the ``len(mask)``-grams of ``text``, with ``_`` at the mask's wildcard positions."""

    def apply_mask(ngram: Column) -> Column:
        for position, character in enumerate(mask, start=1):
            if character == "_":
                ngram = overlay(ngram, lit("_"), position)
        return ngram

    ngrams = char_ngrams(text, len(mask))
    return transform(ngrams, apply_mask) if "_" in mask else ngrams


def _edit_each_position(text: Column, edit_fn) -> Column:
    """Apply ``edit_fn(before, character, after)`` to every character of ``text``."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return transform(
        characters,
        lambda char, index: edit_fn(left(text, index), char, substr(text, index + 2)),
    )


def _exact_key(text: Column) -> Column:
    return concat(lit(":"), text)


def _wildcard_key(before: Column, after: Column) -> Column:
    """Build a join key for any text with exactly one character between ``before`` and ``after``."""
    return concat(F.length(before).cast("string"), lit(":"), before, after)


def _substitution_key(before: Column, _: Column, after: Column) -> Column:
    return _wildcard_key(before, after)


def _insertion_key(before: Column, character: Column, after: Column) -> Column:
    return _wildcard_key(before, concat(character, after))


def _deletion_key(before: Column, _: Column, after: Column) -> Column:
    return _exact_key(concat(before, after))
