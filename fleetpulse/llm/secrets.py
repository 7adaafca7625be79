"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. Rules with no
required trigram, such as a run of hex digits, scan every document.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fleetpulse.llm.staging import materialize
from fleetpulse.llm.trigrams import (
    build_index,
    is_in_bitmap,
    posting_block,
    search_index,
    build_trigram_query,
    collect_query_trigrams,
)

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, rule: INT, end: INT, kind: STRING>>"

# Appending to an array copies it, so prefix scans are computed in chunks of this size.
_CHUNK_SIZE = 128


class SecretRule(NamedTuple):
    """A detection rule that finds the leftmost, non-overlapping matches of ``pattern``.

    ``pattern`` must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
    SecretRule(
        "private_key",
        r"-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}[A-Za-z0-9+/=\s]*+(?:-{5}END [A-Z ]++-{5})?",
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    name: str = "secrets",
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) and add or replace column ``name`` with the matches.

    Each match has a ``start`` and exclusive ``end`` in code points, a ``kind``, and a ``rule``
    index. Matches are ordered by start and rule, and those from different rules may overlap.
    Each row's result depends only on its own text, even if its ID is null or duplicated.

    ``index`` is a trigram index written by ``write_index`` and must cover the current text of
    every row. If omitted, an index is built for the trigrams in ``rules``.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    if index is None:
        index = build_index(docs, collect_query_trigrams(queries.values()))
    index_hits = search_index(index, list(queries.values()))
    candidates = materialize(index_hits.toDF("_block", "_candidates"), "candidates")

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        spans = _find_match_spans(rule, rule_id)
        if rule in queries:
            spans = when(
                is_in_bitmap(candidates["_candidates"][list(queries).index(rule)]),
                spans,
            )
        return coalesce(spans, array().cast(_SPANS_TYPE))

    secrets = sort_array(
        concat(*(apply_rule(*id_and_rule) for id_and_rule in enumerate(rules)))
    )
    joined = docs.join(candidates, posting_block() == candidates["_block"], "left")
    return joined.withColumn(name, secrets).drop(
        candidates["_block"], candidates["_candidates"]
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    name: str = "secrets",
    placeholder: str = PLACEHOLDER,
    index: DataFrame | None = None,
) -> DataFrame:
    """Run ``scan_secrets`` and replace the matches in ``text`` with ``placeholder``.

    Overlapping matches share one placeholder. Texts without matches, including nulls, are
    unchanged. Span offsets still refer to the original text.
    """
    secrets = col(name)

    def redact_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, index: Column) -> Column:
            fragment = concat(
                slice_text(max_ends[index], span["start"]), lit(placeholder)
            )
            return when(span["start"] >= max_ends[index], fragment)

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat_ws("", transform(secrets, redact_span), suffix)

    max_ends = array_prepend(_prefix_scan(secrets["end"], greatest), 0)
    redacted = _let(redact_text, split("text", ""), max_ends)
    text = when(size(secrets) > 0, redacted).otherwise(col("text"))
    return scan_secrets(docs, rules, name, index).withColumn("text", text)


def _find_match_spans(rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's match spans (null if none), deriving offsets from match and gap lengths."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def locate_matches(matches: Column) -> Column:
        def build_span(value: Column, index: Column, ends: Column) -> Column:
            start = ends[index] - length(matches[index])
            span = struct(start, lit(rule_id), ends[index], lit(rule.kind))
            return when(length(value) >= rule.min_length, span)

        def build_spans(ends: Column) -> Column:
            values = extract_group(rule.group) if rule.group else matches
            return array_compact(
                transform(values, lambda value, i: build_span(value, i, ends))
            )

        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return when(
            size(matches) > 0, _let(build_spans, _prefix_scan(lengths, operator.add))
        )

    return _let(locate_matches, extract_group(0)).cast(_SPANS_TYPE)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once even if it is used inside a lambda."""
    names = [f"value_{index}" for index in range(len(values))]
    bindings = array(struct(*(value.alias(name) for name, value in zip(names, values))))
    return transform(bindings, lambda fields: body(*(fields[name] for name in names)))[
        0
    ]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of a non-empty array of non-negative integers."""

    def accumulate(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan(values: Column) -> Column:
        def scan_chunk(acc: Column, start: Column) -> Column:
            carry = F.slice(element_at(acc, -1), -1, 1)
            totals = aggregate(F.slice(values, start, _CHUNK_SIZE), carry, accumulate)
            return array_append(acc, F.slice(totals, 2, _CHUNK_SIZE))

        chunk_starts = sequence(lit(1), size(values), lit(_CHUNK_SIZE))
        chunks = aggregate(chunk_starts, expr("array(array(0))"), scan_chunk)
        return F.slice(flatten(chunks), 2, size(values))

    return _let(scan, values)
