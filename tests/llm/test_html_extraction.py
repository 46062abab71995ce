"""Tests for HTML main text extraction. All pages, reader comments and ads are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import pytest

from starloom.llm.html_blocks import parse_page
from starloom.llm.html_extraction import (
    BlockWeights,
    PageGraph,
    extract_main_text,
    fit_block_weights,
)
from starloom.llm.min_cut import min_cut_source_side
from tests.llm.corpora import to_multiset, with_conflicting_columns
from tests.llm.web_pages import (
    FIRST,
    LAYOUTS,
    NAV_LINKS,
    MAIN_TEXT,
    SHORT_COMMENT,
    SECOND,
    make_article_with_insert,
)


def test_min_cut_finds_lowest_cost_labeling():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-9, 9) for _ in range(rng.randint(0, 7))]
        pairs = combinations(range(len(scores)), 2)
        edges = [(a, b, rng.randint(0, 6)) for a, b in pairs if rng.random() < 0.5]

        def compute_cost(labels) -> tuple[int, int]:
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        best_labels = min(product([False, True], repeat=len(scores)), key=compute_cost)
        assert tuple(min_cut_source_side(scores, edges)) == best_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert PageGraph(LAYOUTS[layout]).main_text(BlockWeights()) == MAIN_TEXT


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        ("<h2>A heading</h2><ul><li>One<li>Two</ul>", ["A heading", "One", "Two"]),
        (
            "<table><tr><th>Comments<th>Day<tr><td>4<td>2</table>",
            ["Comments", "Day", "4", "2"],
        ),
        (
            f"<blockquote><p>{SHORT_COMMENT}</blockquote><pre>x  = 1</pre>",
            [SHORT_COMMENT, "x = 1"],
        ),
        (
            f"<ol>{f'<li><b>A step</b><p>{SHORT_COMMENT}' * 3}</ol>",
            ["A step", SHORT_COMMENT] * 3,
        ),
        (
            "<p>The court read the privacy policy.",
            ["The court read the privacy policy."],
        ),
        (f"<h2>Advertising</h2><p>{SHORT_COMMENT}", ["Advertising", SHORT_COMMENT]),
        (f"<div class='hidden md:block'><p>{SHORT_COMMENT}</div>", [SHORT_COMMENT]),
    ],
)
def test_preserves_blocks_inside_article(part, blocks):
    expected = ["The title", FIRST, *blocks, "Short", SECOND]
    assert (
        PageGraph(make_article_with_insert(part))
        .main_text(BlockWeights())
        .split("\n\n")
        == expected
    )


def test_boilerplate_only_page_has_no_main_text():
    html = f"<header><h1>Site</h1><p>Our motto.</p>{NAV_LINKS}</header><footer>Imprint</footer>"
    assert PageGraph(html).main_text(BlockWeights()) == ""


def test_shuffled_markup_yields_subsequence_of_blocks():
    rng = random.Random(0)
    fragments = re.split("(?=<)", "".join(LAYOUTS.values()))
    for _ in range(2000):
        html = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        page = PageGraph(html)
        blocks = (block.text for block in page.blocks)
        extracted_blocks = filter(None, page.main_text(BlockWeights()).split("\n\n"))
        assert all(text in blocks for text in extracted_blocks)


def test_retains_link_only_block_between_content_blocks():
    html = f"<article><p>{FIRST}<p><a href=x>The source of this claim.</a><p>{SECOND}</article>"
    assert "The source" in PageGraph(html).main_text(BlockWeights())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;lt; &#233;&#xE9; &copy;\n\t b&nbsp;</p>", ["a &lt; éé © b"]),
        ("<P>un<b>bro</B>ken<br>line<p><i>next", ["unbroken line", "next"]),
        (
            '<script>var t="</p><p>x";</script><style>p{}</style><title>t</title>y',
            ["y"],
        ),
        ('<!DOCTYPE html><!-- <p>x --><p title="a>b">1 < 2 <3', ["1 < 2 <3"]),
        (
            "<p hidden>x<p style='display: none'>y</p><svg><text>z</text></svg><svg/>seen",
            ["seen"],
        ),
        ("</div></p>a<h2>b</h3>c<p>d<!-- never closed", ["a", "b", "c", "d"]),
        ('<p>a<a href="cut off', ["a"]),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in parse_page(html)[1]] == blocks


def test_handles_edge_case_rows_and_large_pages(spark):
    large_html = "<div>" * 5000 + f"<p>{FIRST}" * 5000
    pages = [
        (1, None),
        (2, ""),
        (3, NAV_LINKS),
        (None, LAYOUTS["table"]),
        (4, large_html),
    ]
    pages += [(5, LAYOUTS["landmarks"])] * 2
    expected_texts = [
        "",
        "",
        "",
        MAIN_TEXT,
        "\n\n".join([FIRST] * 5000),
        MAIN_TEXT,
        MAIN_TEXT,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text"), fit_block_weights(pages_df)
    )
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        zip([n for n, _ in pages], expected_texts)
    )


def test_fitted_weights_generalize_to_other_layouts(spark, sample_dir):
    weights = fit_block_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    assert weights != BlockWeights()
    assert {PageGraph(html).main_text(weights) for html in LAYOUTS.values()} == {
        MAIN_TEXT
    }


def test_empty_table_returns_prior_weights(spark):
    pages_df = spark.createDataFrame([], "page_id long, html string")
    assert fit_block_weights(pages_df) == BlockWeights()
    assert extract_main_text(pages_df).collect() == []
