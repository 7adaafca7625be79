"""String helpers for trimming, substring matching and templating."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_list,
    concat,
    ilike,
    like,
    lit,
    named_struct,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def contains_term(text: Column, term: Column, ignore_case: bool = False) -> Column:
    """Check whether ``text`` contains ``term``, treating ``%`` and ``_`` as ``LIKE`` wildcards.

    A backslash escapes a following ``%``, ``_`` or backslash. Any other backslash is matched
    literally, whereas a plain ``LIKE`` would fail the job.
    """
    escaped = regexp_replace(term, r"(\\[%_\\])|(\\)", "$1$2$2")
    pattern = concat(lit("%"), escaped, lit("%"))
    return ilike(text, pattern) if ignore_case else like(text, pattern)


def char_ngrams(text: Column, length: int) -> Column:
    """Return all overlapping character n-grams of ``text`` with the given ``length``."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Fill the ``{name}`` placeholders in ``template``. Inserted values are not re-expanded."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            if name not in fields:
                raise ValueError(
                    f"Unknown field {{{name}}} in {template!r}; use {sorted(fields)}"
                )
            parts.append(fields[name])
    return concat(*parts) if parts else lit("")


def concat_ordered(
    sort_key: Column | str, text: Column | str, separator: str = ""
) -> Column:
    """Concatenate each group's ``text`` values in ascending ``sort_key`` order."""
    entry = named_struct(lit("order"), sort_key, lit("text"), text)
    return array_join(sort_array(collect_list(entry))["text"], separator)
