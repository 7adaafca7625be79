"""Trigram inverted index for finding the candidate documents of a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Posting lists are split
into blocks of 64 consecutive ids, each stored as one bitmap, so common trigrams do not become hot
keys and a Boolean query takes a few bitwise operations per block. Matching is case-insensitive.

A single scan needs only the trigrams of its own rules. A full index costs more to build, but is
written once and can be reused for future rules.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    contains,
    exists,
    explode,
    getbit,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from fleetpulse.llm.staging import materialize
from fleetpulse.sources.workspace import scratch_scope

_BLOCK_BITS = 6

# A subpattern that expands to more exact strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 8

# Queries contain only printable ASCII, so other trigrams are not indexed.
_TRIGRAM_PATTERN = "(?=([ -~]{3}))"

# Split text into chunks that overlap by two characters to bound the number of trigrams per row.
_CHUNK_PATTERN = "(?s)(?=(.{3,4098})).{1,4096}"


class TrigramQuery(NamedTuple):
    """A Boolean AND or OR over ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a trigram query that every text matching ``pattern`` satisfies.

    Returns None if no trigram is required or the pattern uses Java-only syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyse(syntax.parse(pattern)))
    except (re.error, Warning):
        return None


def collect_query_trigrams(queries: Iterable[TrigramQuery]) -> set[str]:
    """Return all trigrams referenced by ``queries``."""
    return set().union(*(query.trigrams() for query in queries))


def posting_block() -> Column:
    """Return the block for ``doc_id``. Rows with duplicate or null ids can share a posting."""
    return shiftright(_posting_id(), _BLOCK_BITS)


def is_in_bitmap(bitmap: Column) -> Column:
    """Check whether a row's bit is set in the bitmap of its block."""
    return getbit(bitmap, _posting_bit()) == 1


def build_index(docs: DataFrame, vocabulary: Iterable[str] | None = None) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bitmap``) for ``vocabulary``, or for all trigrams.

    Null texts and texts shorter than three characters produce no postings.
    """
    bit_mask = call_function("shiftleft", lit(1).cast("long"), _posting_bit())
    texts = docs.select("text", posting_block().alias("block"), bit_mask.alias("bit"))
    if vocabulary is None:
        chunks = regexp_extract_all(lower("text"), lit(_CHUNK_PATTERN))
        texts = texts.withColumn("text", explode(chunks))
        trigrams = array_distinct(regexp_extract_all("text", lit(_TRIGRAM_PATTERN)))
    else:
        trigrams = _extract_matching_trigrams(vocabulary)
    postings = texts.select(explode(trigrams).alias("trigram"), "block", "bit")
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def write_index(docs: DataFrame, path: str) -> None:
    """Write the full trigram index as a new Parquet table.

    Postings are clustered by trigram so that searches can skip unrelated row groups.
    """
    with scratch_scope():
        postings = materialize(build_index(docs), "postings")
        postings.orderBy("trigram", "block").write.parquet(path, compression="zstd")


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has candidates, with one bitmap per query in ``bitmaps``.

    ``index`` may be a union of indexes, each built on a subset of the documents.
    """

    def evaluate(term: TrigramQuery | str) -> Column:
        if isinstance(term, str):
            return coalesce(try_element_at("postings", lit(term)), lit(0))
        operands = map(evaluate, term.terms)
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b), operands
        )

    filtered = index.filter(
        col("trigram").isin(sorted(collect_query_trigrams(queries)))
    )
    merged = filtered.groupBy("trigram", "block").agg(bit_or("bitmap").alias("bitmap"))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap")))
    blocks = merged.groupBy("block").agg(postings.alias("postings"))
    bitmaps = array(*map(evaluate, queries)).cast("ARRAY<BIGINT>")
    candidates = blocks.select("block", bitmaps.alias("bitmaps"))
    return candidates.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def _extract_matching_trigrams(vocabulary: Iterable[str]) -> Column:
    trigrams = lit(sorted(vocabulary)).cast("ARRAY<STRING>")

    def match_trigrams(text: Column) -> Column:
        return F.filter(trigrams, lambda trigram: contains(text, trigram))

    # Pass the text through a lambda so it is lowercased once rather than once per trigram.
    return transform(array(lower("text")), match_trigrams)[0]


def _posting_id() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _posting_bit() -> Column:
    return _posting_id().bitwiseAND(2**_BLOCK_BITS - 1).cast("int")


def _analyse(items: Iterable[tuple]) -> set[str] | TrigramQuery | None:
    """Return the exact strings that ``items`` match if there are few, else a query or None."""
    exact_strings, conjuncts = {""}, []
    for part in (_analyse_item(*item) for item in items):
        if (
            isinstance(part, set)
            and len(exact_strings) * len(part) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
        elif isinstance(part, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            conjuncts, exact_strings = [*conjuncts, exact_strings, part], {""}
    if not conjuncts:
        return exact_strings
    terms = tuple(filter(None, map(_to_query, [*conjuncts, exact_strings])))
    return TrigramQuery(True, terms) if terms else None


def _analyse_item(opcode: object, value: object) -> set[str] | TrigramQuery | None:
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if " " <= chr(value) <= "~" else None
    if opcode is syntax.SUBPATTERN:
        return _analyse(value[-1])
    if opcode is syntax.BRANCH:
        return _merge_alternatives([_analyse(branch) for branch in value[1]])
    if opcode is syntax.IN:
        if (syntax.LITERAL, ord("[")) in value:
            raise re.error("Java may read this as a nested class")
        return _merge_alternatives([_analyse_item(*member) for member in value])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, body = value
        if max_count == 1:
            return (
                _analyse(body)
                if min_count
                else _merge_alternatives([_analyse(body), {""}])
            )
        return _to_query(_analyse(body)) if min_count else None
    return None


def _merge_alternatives(
    branches: list[set[str] | TrigramQuery | None],
) -> set[str] | TrigramQuery | None:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    terms = tuple(map(_to_query, branches))
    return None if None in terms else TrigramQuery(False, terms)


def _to_query(known: set[str] | TrigramQuery | None) -> TrigramQuery | None:
    """Convert exact strings to an OR query, with one AND of covering trigrams per string."""
    if not isinstance(known, set):
        return known
    if min(map(len, known)) < 3:
        return None
    covers = ({*re.findall("...", literal), literal[-3:]} for literal in sorted(known))
    return TrigramQuery(
        False, tuple(TrigramQuery(True, tuple(sorted(cover))) for cover in covers)
    )
