"""Main text extraction from web pages using minimum-cut labelling.

A classifier scores each block of a page with its log odds of being content. Positive scores become the capacity of
an edge from the source, and negative scores of an edge to the sink. Smoothness edges connect blocks that are adjacent
or close in the DOM. The minimum s-t cut is then the labelling that best balances each block's own score against
agreement with its neighbours: a short line within an article is kept, while a list of links is dropped.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.corpus import bounded_sample, sanitize_text
from faultline.llm.learning import fit_logistic
from faultline.llm.page_blocks import HEADINGS, Block, parse_page
from faultline.llm.page_layout import (
    FURNITURE,
    LIKELY_ARTICLE,
    MARKED_ARTICLE,
    OUTSIDE,
    Layout,
)
from faultline.llm.tasks import map_elements, with_struct_fields

# Log odds added for each placement, and the range that a block's feature score is clipped to.
_PLACEMENT_ODDS = {
    FURNITURE: -12.0,
    OUTSIDE: -5.0,
    LIKELY_ARTICLE: 3.5,
    MARKED_ARTICLE: 5.0,
}
_APPEARANCE_ODDS_RANGE = (-6.0, 2.5)

# Penalty, in log odds, for assigning different labels to adjacent, sibling or cousin blocks.
_ADJACENT_COST = 0.75
_SIBLING_COST = 1.0
_COUSIN_COST = 0.25

# Capacities are scaled by this factor and rounded to integers to keep the flow computation exact.
_CAPACITY_SCALE = 20

# Cap on the word count feature. Blocks that reach it are never treated as boilerplate notices.
_LONG_BLOCK_WORDS = 40
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|advertisement|sponsored|subscribe"
    "|newsletter|sign (?:in|up)|log in|share this|read more|leave a (?:comment|reply)|enable javascript"
)


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over block features. The default weights are the prior used for fitting.

    The weights apply, in order, to the log word count, the link density, and whether the block ends a sentence, is
    a heading or matches a boilerplate notice. The last weight is the intercept.
    """

    weights: Sequence[float] = (0.8, -6.0, 1.0, 1.0, -6.0, -1.5)

    def log_odds(self, block: Block, placement: int) -> float:
        score = sum(
            weight * value
            for weight, value in zip(self.weights, (*_block_features(block), 1.0))
        )
        return (
            min(max(score, _APPEARANCE_ODDS_RANGE[0]), _APPEARANCE_ODDS_RANGE[1])
            + _PLACEMENT_ODDS[placement]
        )


def fit_block_classifier(pages: DataFrame, max_pages: int = 2000) -> BlockClassifier:
    """Fit a classifier on up to ``max_pages`` distinct pages, with article/boilerplate labels derived from markup.

    Only the counts of the few thousand possible feature vectors are collected to the driver. If the markup yields
    no labels, the default weights are used.
    """
    sample = bounded_sample(
        pages.select(sanitize_text("html").alias("html")), F.col("html"), max_pages
    )
    examples = map_elements(
        F.col("html"),
        _labelled_blocks,
        "array<struct<looks array<double>, label int, share double>>",
    )
    count_rows = (
        sample.select(F.inline(examples))
        .groupBy("looks", "label")
        .agg(F.round(F.sum("share"), 3))
        .collect()
    )
    if not count_rows:
        return BlockClassifier()
    features, labels, counts = map(np.array, zip(*sorted(count_rows)))
    weights = fit_logistic(
        features, labels, np.array(BlockClassifier.weights), strength=5.0, counts=counts
    )
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Add the article ``text``, ``n_blocks`` and ``n_content_blocks``, extracted from each page's full ``html``.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments. Content blocks are joined with a space in page order. By default the classifier is fitted on ``pages``.

    Null, empty and article-less pages produce an empty text, and malformed markup is parsed on a best-effort basis.
    Ties are broken in favour of the labelling with less content. Each input row produces one output row, without a
    shuffle. Existing columns with the same names are overwritten.
    """
    extract = partial(main_text, classifier=classifier or fit_block_classifier(pages))
    return with_struct_fields(
        pages,
        map_elements(
            sanitize_text("html"),
            extract,
            "text string, n_blocks int, n_content_blocks int",
        ),
    )


def main_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> tuple[str, int, int]:
    """Return the main text, total block count and content block count of a single page."""
    blocks, elements = parse_page(html)
    log_odds = map(classifier.log_odds, blocks, Layout(blocks, elements).placements())
    edges = (
        (u, v, round(cost * _CAPACITY_SCALE))
        for u, v, cost in _smoothness_edges(blocks)
    )
    content_indices = sorted(
        min_cut_source_side(
            [round(value * _CAPACITY_SCALE) for value in log_odds], edges
        )
    )
    return (
        " ".join(blocks[index].text for index in content_indices),
        len(blocks),
        len(content_indices),
    )


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of a minimum cut, using shortest augmenting paths.

    ``terminal_capacities[i]`` is the capacity from the source to node i or, if negative, from node i to the sink.
    ``edges`` are undirected. Nodes that cannot reach the sink are never revisited, which keeps later searches local.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side: set[int] = set()
    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            predecessors = {start: start}
            queue = deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and neighbour not in source_side
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                source_side.update(predecessors)
                break
            path = [queue[0]]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[u][v] for v, u in pairwise(path)),
            )
            for v, u in pairwise(path):
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[path[0]] += flow
    return source_side


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield edges linking each block to the previous block and to the latest ones sharing its parent or grandparent."""
    last_index = {}
    for index, block in enumerate(blocks):
        parent = block.element.parent
        ancestor_costs = (
            (None, _ADJACENT_COST),
            (parent, _SIBLING_COST),
            (parent and parent.parent, _COUSIN_COST),
        )
        for level, (ancestor, cost) in enumerate(ancestor_costs):
            if (level, ancestor) in last_index:
                yield last_index[level, ancestor], index, cost
            last_index[level, ancestor] = index


def _block_features(block: Block) -> tuple[float, ...]:
    n_words = min(block.text.count(" ") + 1, _LONG_BLOCK_WORDS)
    return (
        math.log1p(n_words),
        round(block.link_share, 1),
        float(block.text[-1] in '.!?…。"”'),
        float(block.element.tag in HEADINGS),
        float(
            n_words < _LONG_BLOCK_WORDS
            and bool(_NOTICE_PATTERN.search(block.text.lower()))
        ),
    )


def _labelled_blocks(html: str) -> list[tuple]:
    """Return (features, label, sample weight) for each block labelled by the markup. A page's weights sum to 1."""
    blocks, elements = parse_page(html)
    block_placements = zip(blocks, Layout(blocks, elements).placements())
    labelled = [
        (block, placement)
        for block, placement in block_placements
        if placement in (FURNITURE, MARKED_ARTICLE)
    ]
    return [
        (_block_features(block), int(placement == MARKED_ARTICLE), 1 / len(labelled))
        for block, placement in labelled
    ]
