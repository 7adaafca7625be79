"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "one two   three\x1cfour\x85five",
    "İstanbul ΣΊΣΥΦΟΣ Straße 𝔘𝔫𝔦 😀 \x00 <|endoftext|> ﻿",
    "### ... !!! | < >",
    "a " * 200,
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor block bucket count digest end epoch ids kept key length n_tokens n_words
    position rank secrets set shard size spans start text_hash weight _salt _block""".split()

_SYLLABLES = "an ble ea ed en er es ha he in ing ly nd nt on or ou re sh st th ti tion wh".split()
_COMMON_WORDS = "the of and to in is that it a with".split()


def prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def make_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate unrelated texts, exact duplicates, two near-threshold clusters and an edit chain."""
    base_text = prose(rng, 150)
    chain = [prose(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = prose(rng, 6000)
    template = prose(rng, 100)
    texts = [
        *(prose(rng, rng.randint(3, 200)) for _ in range(40)),
        *[prose(rng, 60)] * 50,
        *(apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)),
        *(
            apply_random_edits(rng, long_text, n_edits)
            for n_edits in (0, 80, 95, 105, 150, 400)
        ),
        *chain,
        *(f"{template} {prose(rng, rng.randint(4, 22))}" for _ in range(60)),
        base_text.upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    texts = list(texts)
    rows = (
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    )
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return set(word_ngrams(words, min(5, len(words)))) if words else set()


def cluster_by_brute_force(sets: Mapping[int, set], threshold_pct: int) -> list[tuple]:
    """Cluster by Jaccard similarity, returning (id, set size, min cluster id, is that min id)."""
    parent = {key: key for key in sets}

    def find_root(key: int) -> int:
        return key if parent[key] == key else find_root(parent[key])

    for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ):
            n_common = len(set_a & set_b)
            if 100 * n_common >= threshold_pct * (len(set_a) + len(set_b) - n_common):
                min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
                parent[max_root] = min_root
    return [
        (key, len(sets[key]), find_root(key), find_root(key) == key) for key in sets
    ]
