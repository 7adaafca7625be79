"""Test that results are unchanged when shuffle outputs are lost mid-run, as on executor failure."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor, wait

from fleetpulse.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA, make_near_duplicate_texts
from tests.support import assert_rows_equal, create_df, collect_rows

QUERIES = [
    queries.near_duplicates,
    queries.repeated_passages,
    queries.temperature_mixture,
    queries.virtual_slot_shards,
    queries.packed_pieces,
]


def test_lost_shuffles_are_recomputed_to_the_same_result(spark, tmp_path):
    texts = enumerate(make_near_duplicate_texts(random.Random(3)))
    rows = [
        (i, text, "en", "web" if i % 7 else "books", len(text or ""))
        for i, text in texts
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()

    def run_query(query) -> list[tuple]:
        return collect_rows(query(spark.newSession(), str(tmp_path)))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        expected = list(pool.map(run_query, QUERIES))
        futures, faulted_jobs = [
            pool.submit(run_query, query) for query in QUERIES
        ], set()
        while wait(futures, timeout=0.05).not_done:
            # Inject at most one fault per job so that none exhausts its retries.
            if (
                active_jobs := set(status_tracker.getActiveJobsIds())
            ) and not active_jobs & faulted_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                faulted_jobs |= active_jobs

    assert len(faulted_jobs) > len(QUERIES)
    for future, expected_rows in zip(futures, expected):
        assert_rows_equal(future.result(), expected_rows)
