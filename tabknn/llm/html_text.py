"""Extracts the main text of web pages by classifying their text blocks with a decision tree; see ``kernels.pages``."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabknn.llm.expressions import text_or_empty
from tabknn.llm.kernels.pages import extract_block_features, flatten
from tabknn.llm.kernels.tree import SplitNode, predict_row, fit_tree
from tabknn.llm.labelled_pages import generate_labelled_pages

_MAX_TREE_DEPTH = 12


@dataclass(frozen=True)
class TextExtractor:
    """Extracts a page's article and headline, dropping menus, notices, ads, forms, comments and markup."""

    tree: SplitNode | bool

    @classmethod
    def default(cls) -> TextExtractor:
        """Return an extractor trained on the built-in examples from ``generate_labelled_pages``."""
        return cls._learned(generate_labelled_pages())

    @classmethod
    def fit(cls, labelled: DataFrame, sample_rows: int = 1000) -> TextExtractor:
        """Train on pages (``html``) labelled with their main ``text``, sampling at most ``sample_rows`` by hash."""
        pages = labelled.select(
            text_or_empty("html").alias("html"), text_or_empty("text").alias("text")
        )
        return cls._learned(
            pages.orderBy(F.xxhash64("html", "text")).limit(sample_rows).collect()
        )

    @classmethod
    def _learned(cls, pages: Iterable[tuple[str, str]]) -> TextExtractor:
        features = [extract_block_features([])]
        labels = []
        for html, text in pages:
            blocks, target_text = flatten(html), f" {' '.join(text.split())} "
            features.append(extract_block_features(blocks))
            labels += [f" {block.text} " in target_text for block in blocks]
        return cls(
            fit_tree(np.vstack(features), np.array(labels, bool), _MAX_TREE_DEPTH)
        )

    def extract(self, pages: DataFrame, html_column: str = "html") -> DataFrame:
        """Add a ``text`` column with the main text of each full page. Requires no shuffle.

        The text is empty if the page is null, empty or only boilerplate. Malformed markup is parsed on a best-effort
        basis, with no limit on nesting depth.
        """
        tree = self.tree

        @F.arrow_udf("string")
        def extract_text_udf(htmls: pa.Array) -> pa.Array:
            return pa.array(
                [extract_main_text(html.as_py(), tree) for html in htmls], pa.string()
            )

        return pages.withColumn("text", extract_text_udf(text_or_empty(html_column)))


def extract_main_text(html: str, tree: SplitNode | bool) -> str:
    """Return the blocks that ``tree`` classifies as main text, in document order and joined by single spaces."""
    blocks = flatten(html)
    return " ".join(
        block.text
        for block, row in zip(blocks, extract_block_features(blocks).tolist())
        if predict_row(tree, row)
    )
