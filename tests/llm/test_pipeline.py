from __future__ import annotations

import random

import corpus_pipeline
from fleetpulse.llm.staging import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = [prose(rng, 150) for _ in range(60)]
    # The credential is a dummy value for this test.
    injected_texts = [
        f"{prose(rng, 150)} password=example-value",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
    ]
    low_quality_texts = [" | ".join(prose(rng, 150).split()), *EDGE_CASE_TEXTS]
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 9 else None,
            "web" if doc_id % 6 else None,
            len(text) if text else None,
        )
        for doc_id, text in enumerate(
            [*clean_texts, *injected_texts, *low_quality_texts]
        )
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[5]]))
    results, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        results[name] = current_df = materialize(stage(spark, current_df, ""), name)
    ids = {
        name: sorted(row.doc_id for row in result.collect())
        for name, result in results.items()
    }

    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    assert ids["quality"] == sorted([*range(63), 5])
    assert ids["near_duplicates"] == ids["secrets"] == list(range(61))
    redacted = collect_rows(
        results["secrets"].orderBy("doc_id").select("text", "n_chars")
    )
    expected = [
        *clean_texts,
        injected_texts[0].replace("password=example-value", "[REDACTED]"),
    ]
    assert redacted == [(text, len(text)) for text in expected]
    small_source_ids = [doc_id for doc_id in ids["mixing"] if doc_id % 6 == 0]
    assert len(small_source_ids) > 20 and len(set(ids["mixing"])) < 55
    assert set(ids["packing"]) == set(ids["mixing"])
    assert results["packing"].filter("start = 0").count() == len(ids["mixing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
