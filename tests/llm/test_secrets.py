from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.llm.queries import secret_spans
from fleetpulse.llm.secrets import RULES, SecretRule, redact_secrets, scan_secrets
from fleetpulse.llm.trigrams import (
    TrigramQuery,
    build_index,
    search_index,
    build_trigram_query,
    write_index,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df, collect_rows

# All credentials in this file are dummy test values.
ACCESS = "AKIA" + "X" * 16
HEX = "0123456789abcdef" * 2
EXAMPLES = {
    "assign": "API_KEY: 'example-value",
    "access": ACCESS,
    "hex": HEX,
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 16,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_login": "://someone:example@",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
}

# Reference definitions of the base rules: match first, then filter by minimum length.
REFERENCE_RULES = (
    RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
    *RULES[3:],
)


def plain_spans(text: str | None) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(REFERENCE_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def satisfies(term: TrigramQuery | str, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(subterm, text) for subterm in term.terms
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?x", r"\p{L}abc", "[a[b]]cde"]
)
def test_pattern_without_required_trigram_yields_no_query(pattern):
    assert build_trigram_query(pattern) is None


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "gh[opsru]_x+",
        "ab(cd|ef)+gh.ijk",
        "(?:abc|de[fg]h){2,3}é?xyz",
        "a[^b]cde",
    ],
)
@settings(max_examples=40, deadline=None, database=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert satisfies(query, data.draw(st.from_regex(re.compile(pattern, re.ASCII))))
    assert not satisfies(query, "nothing of the kind")


def test_postings_are_intersected(spark):
    docs = documents(
        spark, ["ABC def", "abc", "def", "xyz", "def abc"], [0, 1, 2, 3, -1]
    )
    queries = [build_trigram_query("abc.def"), build_trigram_query("abc|xyz")]
    actual = search_index(build_index(docs, ["abc", "def", "xyz"]), queries)
    assert_rows_equal(actual, [(0, [0b0001, 0b1011]), (-1, [-(2**63)] * 2)])


def test_spans_match_brute_force_scan(spark, either_size):
    rng = random.Random(1)
    fragments = [
        *EXAMPLES.values(),
        "token",
        "PassWd",
        "ſecret",
        "to\u212aen",
        "abcde",
        "AKIA",
    ]
    fragments += "=:'\" \n😀é"
    texts = [
        *EDGE_CASE_TEXTS,
        *EXAMPLES.values(),
        "token=token: abcdefg",
        f"{ACCESS[:-1]} {HEX[:23]} secret=12345",
        f"😀{HEX} " * 3000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
    ]
    scanned = scan_secrets(with_conflicting_columns(documents(spark, texts))).collect()
    actual = {row.doc_id: [tuple(span) for span in row.secrets] for row in scanned}
    assert actual == dict(enumerate(map(plain_spans, texts)))
    assert {span[3] for spans in actual.values() for span in spans} == {
        rule.kind for rule in RULES
    }


def test_full_index_covers_all_trigrams_of_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x20, 0x7F)), "\n", "é", "😀"]
    lengths = (2, 3, 4096, 4097, 4098, 4099, 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=length)) for length in lengths),
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for trigram in map("".join, word_ngrams(list((text or "").lower()), 3)):
            if trigram.isascii() and trigram.isprintable():
                expected[trigram] = expected.get(trigram, 0) | 1 << doc_id
    index = build_index(with_conflicting_columns(documents(spark, texts)))
    assert_rows_equal(index.select("trigram", "bitmap"), expected.items())


def test_partitioned_index_supports_rule_added_after_indexing(spark, tmp_path):
    texts = [*EXAMPLES.values(), "see Ticket-12345", "a ticket", None]
    docs = documents(spark, texts, [None, 7, 7, *range(len(texts) - 3)])
    for partition_id, predicate in enumerate(
        ("length(text) < 30", "length(text) >= 20")
    ):
        write_index(docs.filter(predicate), f"{tmp_path}/part={partition_id}")
    index = spark.read.parquet(str(tmp_path))
    new_rule = SecretRule("ticket", r"Ticket-\d{5}")
    scanned = scan_secrets(docs, [*RULES, new_rule], index=index).collect()
    expected = {text: plain_spans(text) for text in texts}
    expected["see Ticket-12345"] = [(4, len(RULES), 16, "ticket")]
    assert {
        row.text: [tuple(span) for span in row.secrets] for row in scanned
    } == expected
    plan = get_executed_plan(
        search_index(index, [build_trigram_query(new_rule.pattern)])
    )
    assert "PushedFilters: [In(trigram" in plan


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (f'😀 token = "{HEX}" and {ACCESS}.', '😀 [REDACTED]" and [REDACTED].'),
        (f"secret=x{HEX}x{ACCESS}x end", "[REDACTED] end"),
        (f"{HEX} " * 300, "[REDACTED] " * 300),
        ("a token of thanks", "a token of thanks"),
        ("", ""),
        (None, None),
    ]
    docs = documents(spark, [text for text, _ in cases], [1, 1, None, 1, None, 2])
    assert_rows_equal(
        redact_secrets(docs).select("text"), [(text,) for _, text in cases]
    )


def test_handles_full_scan_only_rules_and_empty_input(spark):
    scanned = scan_secrets(documents(spark, [f"x {HEX}"]), [RULES[2]])
    assert collect_rows(scanned.select("secrets.start", "secrets.end")) == [([2], [34])]
    assert redact_secrets(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_scans_sample_data_without_python_workers(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = plain_spans(row["text"])
        labels = [(rule, f"{kind}:{start}:{end}") for start, rule, end, kind in spans]
        base_labels = ",".join(label for rule, label in labels if rule < 3)
        counts = (
            sum(rule == rule_index for rule, _ in labels) for rule_index in range(3)
        )
        digest = hashlib.sha256(base_labels.encode()).hexdigest()
        return row["doc_id"], *counts, digest, ",".join(label for _, label in labels)

    result = secret_spans(spark, sample_dir)
    assert_rows_equal(result, map(build_expected_row, read_sample_rows(sample_dir)))
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "RDD")
    )
