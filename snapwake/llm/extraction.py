"""Extract the main text of web pages by minimum-cut labelling of their text blocks.

A logistic classifier scores each block with the log-odds of being content, which become its edge
capacity from the source or to the sink. Pairwise edges connect blocks that are consecutive or close
in the element tree. The minimum cut is the labelling most consistent with both signals: an isolated
link inside the article is kept, while a text-heavy block among menus is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, posexplode, xxhash64

from snapwake.llm.frames import uniform_hash
from snapwake.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page
from snapwake.llm.min_cut import find_min_cut_source_side
from snapwake.llm.page_layout import PageLayout
from snapwake.llm.regression import fit_weights
from snapwake.llm.texts import make_text_udf

# Block features and their prior weights, used to initialize and regularize training.
_PRIOR_WEIGHTS = {
    "bias": -2.5,
    "log_length": 0.5,
    "link_share": -8.0,
    "ends_sentence": 0.5,
    "heading": 0.5,
    "headline": 8.0,
    "in_main_container": 5.0,
    "foreign_box": -4.0,
    "foreign_named_box": -7.0,
}

# Log-odds adjustments for explicit markup: for blocks marked as boilerplate, and for blocks inside
# (added) or outside (subtracted) a declared article.
_BOILERPLATE_MARKUP_LOG_ODDS = -30.0
_ARTICLE_MARKUP_LOG_ODDS = 3.0

_PRIOR_REGULARIZATION = 0.05
_CAPACITY_PER_NAT = 1000
_MAX_TREE_DISTANCE = 8
_SENTENCE_ENDS = tuple('.!?…。”"')


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor with classifier `weights` and log-odds penalties for separating blocks
    that are consecutive (`adjacency`) or siblings with the same tag and classes (`kinship`).
    """

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())
    adjacency: float = 1.5
    kinship: float = 1.0

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        max_pages: int = 1_000,
        max_blocks: int = 20_000,
        seed: int = 0,
    ) -> Extractor:
        """Fit the classifier on blocks whose markup labels them as boilerplate or article content.

        Uses a hash sample of about `max_pages` distinct pages and collects at most `max_blocks`
        blocks to the driver. Keeps the prior weights if there are no labelled blocks.
        """
        fraction = max_pages / max(1, pages.count())
        sample = (
            pages.select("html")
            .filter(uniform_hash(seed, "html") < fraction)
            .distinct()
        )
        examples = make_text_udf(_extract_labelled_blocks, "array<array<double>>")(
            "html"
        )
        blocks = sample.select(xxhash64("html").alias("page"), posexplode(examples))
        sampled_rows = blocks.orderBy(uniform_hash(seed, "page", "pos")).take(
            max_blocks
        )
        matrix = np.array([row.col for row in sampled_rows]).reshape(
            -1, len(_PRIOR_WEIGHTS) + 1
        )
        prior = np.array(cls().weights)
        weights = fit_weights(
            matrix[:, 1:],
            matrix[:, 0],
            _PRIOR_REGULARIZATION * (len(matrix) + 1),
            prior,
        )
        return cls(tuple(weights.round(6).tolist()))

    def main_text(self, html: str) -> str:
        """Return a page's content blocks in document order, one per line."""
        page = parse_page(html)
        layout = PageLayout.of(page)
        terminal_capacities = [
            round(_CAPACITY_PER_NAT * self._log_odds(block, page, layout))
            for block in page.blocks
        ]
        content_indices = find_min_cut_source_side(
            terminal_capacities, self._ties(page)
        )
        return "\n".join(page.blocks[index].text for index in sorted(content_indices))

    def column(self, html: Column | str) -> Column:
        """Apply `main_text` to an HTML column. Null input yields an empty string."""

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(map(self.main_text, _decode_pages(pages)), pa.string())

        return make_text_udf(extract, "string")(html)

    def _log_odds(self, block: Block, page: Page, layout: PageLayout) -> float:
        log_odds = sum(
            map(
                float.__mul__,
                self.weights,
                _extract_block_features(block, page, layout),
            )
        )
        if layout.boilerplate[block.element]:
            return log_odds + _BOILERPLATE_MARKUP_LOG_ODDS
        sign = 1 if block.element in layout.main else -1
        return log_odds + sign * layout.declared * _ARTICLE_MARKUP_LOG_ODDS

    def _ties(self, page: Page) -> Iterator[tuple[int, int, int]]:
        elements = page.elements
        boxes = [elements[block.element].box for block in page.blocks]
        for index, (box, next_box) in enumerate(pairwise(boxes)):
            proximity = 0.5 ** max(0, _tree_distance(box, next_box, elements) - 2)
            yield index, index + 1, round(
                _CAPACITY_PER_NAT * self.adjacency * proximity
            )
        last_index_by_key = {}
        for index, box in enumerate(boxes):
            sibling_key = elements[box].parent, elements[box].kind
            if sibling_key in last_index_by_key:
                yield last_index_by_key[sibling_key], index, round(
                    _CAPACITY_PER_NAT * self.kinship
                )
            last_index_by_key[sibling_key] = index


def extract_main_text(
    pages: DataFrame, extractor: Extractor | None = None
) -> DataFrame:
    """Add the main `text` extracted from each row's `html`, and its length as `n_chars`.

    The text is empty if the page is null, empty or all boilerplate. Extraction itself requires no
    shuffle. If no `extractor` is given, one is trained on `pages`.
    """
    extractor = extractor or Extractor.train(pages)
    return pages.withColumn("text", extractor.column("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _decode_pages(pages: pa.Array) -> Iterator[str]:
    return (
        page.decode(errors="replace")
        for page in pages.cast(pa.large_binary()).to_pylist()
    )


def _extract_block_features(
    block: Block, page: Page, layout: PageLayout
) -> tuple[float, ...]:
    """Return the block's feature vector in the order of `_PRIOR_WEIGHTS`."""
    box = page.box(block)
    is_foreign = (
        box.tag == "div"
        and box.kind not in layout.native
        and box.box != layout.main.start
    )
    return (
        1.0,
        min(2.0, math.log(len(block.text) / 80)),
        block.link_share,
        float(block.text.endswith(_SENTENCE_ENDS)),
        float(box.tag in HEADING_TAGS),
        float(block.element in layout.headline),
        float(block.element in layout.main),
        float(is_foreign),
        float(is_foreign and bool(box.labels)),
    )


def _extract_labelled_blocks(pages: pa.Array) -> pa.Array:
    """Return, per page, a `[label, *features]` row for each block labelled by its markup."""

    def generate_examples(page: Page) -> Iterator[list[float]]:
        layout = PageLayout.of(page)
        for block in page.blocks if layout.declared else ():
            is_boilerplate = layout.boilerplate[block.element]
            if is_boilerplate or block.element in layout.main:
                yield [
                    float(not is_boilerplate),
                    *_extract_block_features(block, page, layout),
                ]

    examples_per_page = [
        list(generate_examples(parse_page(html))) for html in _decode_pages(pages)
    ]
    return pa.array(examples_per_page, pa.list_(pa.list_(pa.float64())))


def _tree_distance(first: int, second: int, elements: list[Element]) -> int:
    """Return the path length between two elements, capped at `_MAX_TREE_DISTANCE`."""
    distance = 0
    while first != second and distance < _MAX_TREE_DISTANCE:
        if elements[first].depth < elements[second].depth:
            first, second = second, first
        first = elements[first].parent
        distance = distance + 1
    return distance
