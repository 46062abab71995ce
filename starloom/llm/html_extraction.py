"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each text block's log odds of being content, which set the capacities
of its edges to the source and sink. Additional edges connect blocks that are adjacent or close in
the tree, so a short line is classified with its surrounding paragraphs and a long menu entry with
its menu.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.llm.arrays import RaggedArray
from starloom.llm.frames import deterministic_sample
from starloom.llm.html_blocks import Element
from starloom.llm.html_layout import PROSE_TAGS, Layout
from starloom.llm.html_marks import MarkupLabel
from starloom.llm.min_cut import min_cut_source_side
from starloom.llm.workers import apply_in_batches

_SENTENCE_ENDS = '.!?:"”…。'
# Common phrases in legal notices and calls to action, and the maximum length of such a notice.
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|(we use|uses) cookies|privacy policy|our newsletter"
)
_MAX_NOTICE_LENGTH = 300
# Normalize lengths by this, or the length weight would act as a second, less regularized bias.
_TYPICAL_BLOCK_LENGTH = 100

# Edge capacities are log odds scaled by 100.
_LOG_ODDS_SCALE = 100
_LABEL_LOG_ODDS = {
    MarkupLabel.CONTENT: 150,
    MarkupLabel.NONE: 0,
    MarkupLabel.FURNITURE: -1500,
}
_ADJACENT_EDGE_WEIGHT = 150
_SIBLING_EDGE_WEIGHT = 50


class BlockWeights(NamedTuple):
    """Logistic regression weights for the block features. The defaults are the prior for fitting."""

    bias: float = -2.6
    log_length: float = 0.35
    link_share: float = -5.0
    ends_sentence: float = 0.4
    prose_tag: float = 0.6
    headline: float = 4.0
    in_body: float = 3.8
    notice: float = -3.4


def extract_main_text(
    pages: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html``, joined by blank lines.

    Menus, headers, footers, sidebars, notices, ads, forms, comments and hidden elements are
    excluded. A page that is null, empty or has no content yields an empty string. Each row is
    processed independently, regardless of its other columns.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [page.main_text(weights) for page in _parse_pages(html_batch)], pa.string()
        )

    text = apply_in_batches(pages.sparkSession, extract_batch, col("html"), "string")
    return pages.withColumn("text", text)


def fit_block_weights(
    pages: DataFrame,
    max_pages: int = 500,
    max_blocks: int = 200,
    prior_weight: float = 0.1,
) -> BlockWeights:
    """Fit the classifier on blocks that the page markup labels as content or boilerplate.

    The model then generalizes to blocks and pages without such markup. Training uses at most
    ``max_pages`` pages, sampled by the hash of ``page_id``, and ``max_blocks`` evenly spaced blocks
    per page. ``prior_weight`` regularizes the weights toward the defaults, which are returned
    unchanged if the sample is empty.
    """

    def extract_examples(html_batch: pa.Array) -> pa.Array:
        page_examples = [page.marked_examples() for page in _parse_pages(html_batch)]
        samples = [
            examples[:: max(-(-len(examples) // max_blocks), 1)]
            for examples in page_examples
        ]
        return pa.array(
            [np.array(sample, np.float64).tobytes() for sample in samples], pa.binary()
        )

    sampled_pages = pages.join(
        deterministic_sample(pages.select("page_id"), max_pages), "page_id"
    )
    examples_col = apply_in_batches(
        pages.sparkSession, extract_examples, col("html"), "binary"
    ).alias("examples")
    deduplicated = (
        sampled_pages.select("page_id", examples_col)
        .groupBy("page_id")
        .agg(F.min("examples"))
    )
    rows = sorted(deduplicated.collect())

    prior = np.array(BlockWeights())
    dataset = np.frombuffer(b"".join(row[1] for row in rows)).reshape(
        -1, len(prior) + 1
    )
    features = dataset[:, :-1]
    labels = dataset[:, -1]
    sample_weight = 1 / max(len(dataset), 1)
    # The sigmoid's derivative is at most 1/4, so steps using this Hessian bound never overshoot.
    hessian_bound = features.T @ features * sample_weight / 4 + prior_weight * np.eye(
        len(prior)
    )
    weights = prior.copy()
    for _ in range(100):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        gradient = features.T @ errors * sample_weight + prior_weight * (
            weights - prior
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return BlockWeights(*weights.tolist())


def _parse_pages(html_batch: pa.Array) -> Iterator[PageGraph]:
    return (
        PageGraph(html.tobytes().decode(errors="replace"))
        for html in RaggedArray.of_texts(html_batch)
    )


class PageGraph:
    """A graph whose nodes are a page's text blocks."""

    def __init__(self, html: str) -> None:
        self.layout = Layout(html)
        self.blocks, self.marks = self.layout.blocks, self.layout.marks

    def main_text(self, weights: BlockWeights) -> str:
        if not self.blocks:
            return ""
        logits = (np.array(self._features()) * weights).sum(axis=1) * _LOG_ODDS_SCALE
        scores = [
            int(logit) + _LABEL_LOG_ODDS[label]
            for logit, label in zip(logits.tolist(), self.marks)
        ]
        content_mask = min_cut_source_side(scores, self._ties())
        return "\n\n".join(
            block.text
            for block, is_content in zip(self.blocks, content_mask)
            if is_content
        )

    def marked_examples(self) -> list[tuple[float, ...]]:
        """Return each markup-labeled block's features, followed by 1 for content or 0 otherwise."""
        examples = zip(self._features(), self.marks)
        return [
            (*features, label is MarkupLabel.CONTENT)
            for features, label in examples
            if label is not MarkupLabel.NONE
        ]

    def _ties(self) -> Iterator[tuple[int, int, int]]:
        last_sibling_index: dict[tuple[Element | None, str], int] = {}
        for index, block in enumerate(self.blocks):
            if index:
                yield index - 1, index, _ADJACENT_EDGE_WEIGHT // (1 + block.distance)
            sibling_key = block.element.box, block.element.tag
            if sibling_key in last_sibling_index:
                yield last_sibling_index[sibling_key], index, _SIBLING_EDGE_WEIGHT
            last_sibling_index[sibling_key] = index

    def _features(self) -> list[tuple[float, ...]]:
        """Return one feature vector per block, in :class:`BlockWeights` field order."""
        return [
            (
                1.0,
                log(len(block.text) / _TYPICAL_BLOCK_LENGTH),
                block.link_share**2,
                block.text[-1] in _SENTENCE_ENDS,
                block.element.tag in PROSE_TAGS,
                index == self.layout.headline,
                index in self.layout.body,
                len(block.text) <= _MAX_NOTICE_LENGTH
                and bool(_NOTICE_PATTERN.search(block.text.lower())),
            )
            for index, block in enumerate(self.blocks)
        ]
