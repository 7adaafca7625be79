from __future__ import annotations

import html
import random
import re
from itertools import combinations, product

import pytest

from fleetpulse.llm.block_classifier import PRIOR_WEIGHTS, fit_weights
from fleetpulse.llm.main_text import extract_main_text, label_blocks, minimum_cut
from fleetpulse.llm.queries import page_main_text
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# All pages are synthetic test data.
ONE, TWO, NOISE = (prose(random.Random(seed), 50) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}"
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href='/b'>World news</a></ul>"
COMMENT_HTML = f"<div><div>reader7</div><p>{NOISE}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><article><p>{NOISE}</p></article></aside></main><footer><p>{NOISE}</p></footer>",
    "named": f"<div class='cookieBar'>{NOISE}</div><div id='content'>{ARTICLE_HTML}</div>"
    f"<div class='side-bar'><p>{NOISE}</p></div><div id='comments'>{COMMENT_HTML * 9}</div>",
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>{NOISE}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 9}</div>"
    "<div>&copy; example.org</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NOISE[:80]}</table>",
    "wrapped": f"<form><div class='page has-sidebar'><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div>",
    "nested comments": f"<article>{ARTICLE_HTML}<article><h1>Reply</h1><p>{NOISE}</p></article></article>",
    "minor headline": f"<h1>Site</h1><article><header><h2>Title</h2></header><p>{ONE}<p>Short."
    f"<p>{TWO}</article>",
    "interrupted": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}</p>"
    f"<div class='ad'>{NOISE}</div><p>Short.</p><form><label>Mail</label><button>Go</button></form>"
    f"<p hidden>{NOISE}</p><p>{TWO}</p>{NAV_LINKS_HTML}"
    f"<section class='comments'>{COMMENT_HTML * 5}</section></article>",
    "wrapped paragraphs": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p></div>"
    f"<div><p>Short.</p></div><div><p>{TWO}</p></div></div><div>{NAV_LINKS_HTML}</div>",
    "split article": f"<main><h1>Title</h1><section><p>{ONE}</p><p>Short.</p></section>"
    f"<aside>{NOISE}</aside><section><p>{TWO}</p></section></main>",
    "unnamed sections": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}</p><p>Short.</p></div>"
    f"<div><p>{TWO}</p><form>Mail</form></div></div><div>{COMMENT_HTML}</div>",
    "headline above": f"<nav>{NAV_LINKS_HTML}</nav><h1>Title</h1><div class='entry-content'>"
    f"<p>{ONE}<p>Short.<p>{TWO}",
    "teaser": f"<div>{ARTICLE_HTML}</div><div><article><h3>More</h3><p>{NOISE}</p></article></div>",
    "forum posts": f"<div>{ARTICLE_HTML}</div><div><div class='post'>reader7<p>{NOISE}</p></div></div>",
    "long comment": f"<div>{ARTICLE_HTML}</div><div><div>reader7{f'<p>{NOISE}' * 9}</div>{COMMENT_HTML}</div>",
    "headed comments": f"<main><div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>{COMMENT_HTML * 3}</div>",
    "inline adverts": f"<article><h1>Title</h1><p>{ONE}</p><ins class='adsbygoogle'>Buy</ins>"
    f"<p>Short.<span class='ad'>Buy</span></p><p>{TWO}</p></article>",
    "modifiers": f"<article class='has-comments tag-social'>{ARTICLE_HTML}</article>"
    f"<div id='comments'>{COMMENT_HTML * 9}</div>",
    "long banner": f"<div><h1>Site</h1><p>{NOISE}<p>{NOISE}</p><article><h2>Title</h2><p>{ONE}"
    f"<p>Short.<p>{TWO}</article></div>",
    "bare": f"<title>x</title><script>var s = '<p>no</p>'</script><style>p{{}}</style>{ARTICLE_HTML}",
}

MARKUP_CASES = {
    "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;&nbsp;c</p>": "a&b <i> é😀 &amp; c",
    "<p> one\n\t<b>tw</b>o<br>three <!-- <p>no</p> --></p><p> </p>": "one two three",
    "<ARTICLE><P title='a>b'>Up<UL><LI>1<LI>2</UL><![odd]><P><B>open": "Up\n\n1\n\n2\n\nopen",
    "just words": "just words",
    f"<div>{NOISE}</div><article><p>One line.</p></article><div>{NOISE}</div>": "One line.",
    "<svg><title/></svg>1 < 2 <SCRIPT>a</b></Script >and <?x?>3 > 2<svg/>!": "1 < 2 and 3 > 2!",
    **{
        f"cut {opening * 200_000}": "cut"
        for opening in ("<a ", "<!--", '<p a="', "</", "<style")
    },
    f"<body hidden>&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{NOISE}</footer>": "",
    "<div>" * 20_000 + "deep" + "</span></p>" * 20_000: "deep",
    f"<article>{'<p>line</p>' * 50_000}</article>": "\n\n".join(["line"] * 50_000),
    "": "",
    None: "",
}


def extract_texts(spark, pages, weights=PRIOR_WEIGHTS) -> list[str]:
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(i, None, page) for i, page in enumerate(pages)]
    )
    return [
        text
        for _, _, text in sorted(collect_rows(extract_main_text(pages_df, weights)))
    ]


def test_extracts_article_from_every_layout(spark):
    actual = dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_handles_html_entities_whitespace_and_malformed_markup(spark):
    assert extract_texts(spark, MARKUP_CASES) == list(MARKUP_CASES.values())


def test_training_on_one_layout_does_not_regress_others(spark, large_sample_dir):
    weights = fit_weights(spark.read.parquet(f"{large_sample_dir}/pages.parquet"))
    assert weights != PRIOR_WEIGHTS
    expected = dict.fromkeys(LAYOUTS.values(), ARTICLE_TEXT) | MARKUP_CASES
    assert extract_texts(spark, expected, weights) == list(expected.values())


def test_adjacent_blocks_override_classifier_prediction(spark):
    page = f"<article><p>{ONE}</p><p><a href='/x'>The full report</a></p><p>{TWO}</p></article>"
    row = label_blocks(create_df(spark, PAGE_SCHEMA, [(1, None, page)])).first()
    assert row.log_odds[1] < 0 and row.is_content == [True] * 3


@pytest.mark.parametrize("seed", range(40))
def test_minimum_cut_cost_matches_brute_force(seed):
    rng = random.Random(seed)
    edges = [{} for _ in range(8)]
    terminals = [rng.randint(-9, 9) for _ in edges]
    for a, b in rng.sample(list(combinations(range(8), 2)), 12):
        edges[a][b] = edges[b][a] = rng.randint(1, 5)

    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(value)
            for value, label in zip(terminals, labels)
            if (value > 0) != label
        )
        return unary_cost + sum(
            edges[a][b] for a in range(8) for b in edges[a] if labels[a] > labels[b]
        )

    cut = minimum_cut(list(terminals), [dict(neighbours) for neighbours in edges])
    assert compute_cost(cut) == min(map(compute_cost, product([False, True], repeat=8)))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages = create_df(
        spark, PAGE_SCHEMA, [(1, "u", "<p>a</p>")] * 2 + [(None, None, "b")]
    )
    pages = with_conflicting_columns(pages).withColumn("text", pages.url)
    assert_rows_equal(
        extract_main_text(pages), [(1, "u", "a"), (1, "u", "a"), (None, None, "b")]
    )
    assert extract_main_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        return row["page_id"], row["url"], text, len(text)

    assert_rows_equal(
        page_main_text(spark, sample_dir),
        map(build_expected_row, read_sample_rows(sample_dir, "pages")),
    )
