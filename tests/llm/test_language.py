from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql.functions import asc_nulls_last, expr

from fleetpulse.llm.language import fit_dictionaries, identify_language
from fleetpulse.llm.queries import compression_language
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

# Syllables for two synthetic languages.
SYLLABLES = {"ka": "ka ri to mu sen la".split(), "zu": "zu vel osh ni dra ge".split()}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, lang, 80), lang, None, 0)
        for i, lang in enumerate(["ka", "zu"] * 40)
    ]
    invalid_rows = [
        (90, None, "xx", None, 0),
        (91, "123", "xx", None, 3),
        (92, "a", None, None, 1),
    ]
    return create_df(spark, DOCUMENT_SCHEMA, [*rows, *[rows[1]] * 100, *invalid_rows])


def test_dictionaries_are_bounded_deterministic_and_robust_to_duplicates(labelled):
    dictionaries = fit_dictionaries(labelled, sample_texts=20, size=2000)
    assert list(dictionaries) == ["zu", "ka"]
    for content in dictionaries.values():
        assert len(content) <= 2040 and len(set(content.split())) > 80
    assert (
        fit_dictionaries(labelled.repartition(5), sample_texts=20, size=2000)
        == dictionaries
    )


def test_scores_full_text_and_rejects_low_margin_predictions(spark, labelled):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, "ka", 5).upper(), "ka"),
        (
            generate_text(rng, "ka", 5000) + " " + generate_text(rng, "zu", 300_000),
            "zu",
        ),
        ("語", "und"),
        *((text, "und") for text in (None, "", "12 ½ !?")),
    ]
    docs = documents(spark, [text for text, _ in cases], [0, 1, 2, 3, 3, None])
    predictions = identify_language(
        with_conflicting_columns(docs), fit_dictionaries(labelled)
    )
    rows = predictions.orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.lang for row in rows] == [lang for _, lang in cases]
    assert [(row.best_lang, row.margin) for row in rows[2:]] == [
        ("zu", 0),
        *[("und", 0)] * 3,
    ]


def test_handles_empty_training_and_prediction_inputs(spark, labelled):
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert fit_dictionaries(empty_df) == {}
    assert_rows_equal(
        identify_language(documents(spark, ["words"]), {}), [(0, "und", 0.0, "und")]
    )
    assert identify_language(empty_df, fit_dictionaries(labelled)).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = compression_language(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows) and len(rows) == len(labels)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    corrupted_lang = expr("if(crc32(binary(string(doc_id))) % 5 = 0, 'xx', lang)")
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = collect_rows(compression_language(spark, sample_dir))
    assert_rows_equal(compression_language(spark, str(tmp_path)), expected)


def test_fits_dictionary_for_language_with_only_duplicate_texts(spark):
    texts = {
        "en": "the weather is fine",
        "de": "das wetter ist gut",
        "fr": "il fait beau",
    }
    unique_df = spark.createDataFrame(list(texts.items()), "lang STRING, text STRING")
    duplicated_df = unique_df.selectExpr("*", "explode(sequence(1, 5000)) AS copy")
    dictionaries = fit_dictionaries(duplicated_df, sample_texts=2)
    assert dictionaries == {lang: f" {text} ".encode() for lang, text in texts.items()}
