"""Scaled MinHash (FracMinHash) text sketches, implemented with SQL functions only.

A sketch keeps every shingle hash in a fixed fraction of the hash space. Because all texts sample the same range, a
sketch grows with its text, the sketch of a union is the union of the sketches, and the containment of a paragraph in a
book is estimated as accurately as its containment in another paragraph.

A short text yields too few hashes for a reliable estimate, so a sketch also keeps a minimum number of the text's
smallest hashes (bottom-k). Two sketches are compared over the hash range in which both are complete.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm.expressions import column, bind_once, lower_ascii, words
from tabknn.llm.frames import broadcast_if_small


@dataclass(frozen=True)
class MinHashSketcher:
    """Builds sketches: sorted arrays of distinct 63-bit hashes, comparable only when built with the same settings.

    Attributes:
        fraction: the fraction of the hash space to retain.
        shingle_words: the number of words per shingle, with A-Z lowercased. A shorter text forms a single shingle.
        least_hashes: how many of the smallest hashes are always retained. Texts with fewer shingles compare exactly.
    """

    fraction: float = 0.125
    shingle_words: int = 5
    least_hashes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "fraction must be above 0 and at most 1, and a shingle needs a word"
            )
        if self.least_hashes < 1:
            raise ValueError("least_hashes must be at least 1")

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a whole text. It is empty if and only if the text is null or has no words."""

        def hash_shingles(tokens: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = (
                    F.get(tokens, start + offset)
                    for offset in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            starts = F.sequence(
                F.lit(0), F.greatest(F.size(tokens) - self.shingle_words, F.lit(0))
            )
            return F.when(
                F.size(tokens) > 0, F.transform(starts, hash_shingle_at)
            ).otherwise(F.array())

        return bind_once(
            bind_once(words(lower_ascii(text)), hash_shingles), self._retained
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return bind_once(F.concat(left, right), self._retained)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate from two sketches the fraction of the query's shingles in the reference; 0 for an empty query."""
        return F.coalesce(
            F.try_divide(
                F.size(F.array_intersect(query, reference)),
                self._n_within(query, reference),
            ),
            F.lit(0.0),
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches; 1 if both are empty."""
        n_total = self._n_within(left, right) + self._n_within(right, left)
        jaccard = bind_once(
            F.size(F.array_intersect(left, right)),
            lambda overlap: F.try_divide(overlap, n_total - overlap),
        )
        return F.coalesce(jaccard, F.lit(1.0))

    def corpus_sketch(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Merge the sketches of all documents, returning one row per distinct ``hash``."""
        return docs.select(
            F.explode(self._sampled(text_column)).alias("hash")
        ).distinct()

    def containment_in_corpus(
        self,
        docs: DataFrame,
        corpus_sketch: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Estimate the fraction (``containment``) of each id's shingles that occur in a corpus; 0 if it has none."""
        hashes = docs.select(
            column(id_column), F.explode_outer(self._sampled(text_column))
        ).toDF("id", "hash")
        joined = hashes.join(
            broadcast_if_small(corpus_sketch.select("hash", F.lit(1.0).alias("hit"))),
            "hash",
            "left",
        )
        return (
            joined.groupBy("id")
            .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
            .toDF(id_column, "containment")
        )

    @property
    def _threshold(self) -> int:
        return int(self.fraction * (1 << 63)) - 1

    def _sampled(self, text_column: str) -> Column:
        """Return a text's hashes up to the threshold, or its smallest hash if there are none.

        A corpus sketch is complete only up to the threshold.
        """
        return replace(self, least_hashes=1).sketch(column(text_column))

    def _retained(self, hashes: Column) -> Column:
        bottom_k = F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.least_hashes)
        below_threshold = F.sort_array(
            F.array_distinct(F.filter(hashes, lambda h: h <= self._threshold))
        )
        return bind_once(
            below_threshold,
            lambda sample: F.when(
                F.size(sample) >= self.least_hashes, sample
            ).otherwise(bottom_k),
        )

    def _n_within(self, sketch: Column, other: Column) -> Column:
        """Count the hashes of ``sketch`` that fall in the range where ``other`` is complete."""
        upper_bound = F.greatest(F.lit(self._threshold), F.array_max(other))
        n_in_range = bind_once(
            upper_bound, lambda bound: F.size(F.filter(sketch, lambda h: h <= bound))
        )
        return F.when(F.size(other) < self.least_hashes, F.size(sketch)).otherwise(
            n_in_range
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
