from __future__ import annotations

import random
import re

from fleetpulse.llm.block_classifier import PRIOR_WEIGHTS, fit_weights
from fleetpulse.llm.html_blocks import read_examples
from fleetpulse.llm.main_text import extract_main_text
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ZERO_PRIOR_WEIGHTS = dict.fromkeys(PRIOR_WEIGHTS, 0.0)


def marked_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page with ads between its paragraphs, and its expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        prose(rng, rng.randint(3, 60)) for _ in range(rng.randint(4, 8))
    )
    body = "".join(
        f"<p>{text}</p><div class='ad'>{prose(rng, 6)}</div>" for text in paragraphs
    )
    menu = "".join(
        f"<li><a href='/'>{prose(rng, 2)}</a>" for _ in range(rng.randint(2, 6))
    )
    article = f"<article><h1>{title}</h1>{body}</article>"
    page = f"<nav><ul>{menu}</ul></nav>{article}<footer>{prose(rng, 12)}</footer>"
    return page, "\n\n".join([title, *paragraphs])


def unmarked(page: str) -> str:
    return re.sub(r"(</?)(?:article|footer|nav|div class='ad')>", r"\1div>", page)


def table(spark, pages):
    return create_df(
        spark, PAGE_SCHEMA, [(i, None, page) for i, page in enumerate(pages)]
    )


def test_classifier_generalizes_to_unseen_pages_without_semantic_markup(spark):
    train_df = table(spark, [marked_page(seed)[0] for seed in range(200)])
    weights = fit_weights(train_df, prior=ZERO_PRIOR_WEIGHTS, prior_strength=0.01)
    pages, texts = zip(*map(marked_page, range(200, 260)))
    held_out_df = table(spark, map(unmarked, pages))

    assert not {row.text for row in extract_main_text(held_out_df).collect()} & set(
        texts
    )
    assert_rows_equal(
        extract_main_text(held_out_df, weights).drop("url"), enumerate(texts)
    )


def test_each_block_yields_examples_with_and_without_markup_features():
    examples = read_examples(
        "<nav>Home</nav><article><p>One</p></article><div>Aside</div>"
    )
    actual = [
        (block.text, block.in_furniture, block.in_article, label)
        for block, label in examples
    ]
    assert actual == [
        ("Home", True, False, False),
        ("One", False, True, True),
        ("Aside", False, False, False),
        ("Home", False, False, False),
        ("One", False, False, True),
        ("Aside", False, False, False),
    ]


def test_training_sample_is_bounded_and_deduplicated(spark):
    page = marked_page(0)[0]
    train_df = table(spark, [page] * 5)
    expected = fit_weights(train_df)
    assert expected != PRIOR_WEIGHTS
    assert fit_weights(table(spark, [page] * 50), sample_pages=5) == expected
    assert fit_weights(with_conflicting_columns(train_df.union(train_df))) == expected


def test_returns_prior_weights_without_article_markup(spark):
    rows = [(None, None, None), (1, "u", ""), (2, "u", unmarked(marked_page(0)[0]))]
    assert fit_weights(create_df(spark, PAGE_SCHEMA, rows)) == PRIOR_WEIGHTS
    assert fit_weights(create_df(spark, PAGE_SCHEMA, [])) == PRIOR_WEIGHTS
