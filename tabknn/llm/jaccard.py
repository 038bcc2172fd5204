"""Clusters near-duplicate documents with an exact Jaccard join on word shingles, using token-combination prefixes.

1. Deduplicate identical texts, keeping one representative.
2. Count every shingle in the corpus. A text whose prefix contains only shingles unique to it cannot have a match.
3. Build signatures for the remaining texts from single rare shingles and from combinations of frequent ones; see
   ``kernels.prefixes``.
4. Verify each text against its most likely match, which merges a cluster of near-duplicates in linear time.
5. Where several groups still share a signature, probe the blocks of the other texts with that signature and verify
   the matches there. This finds all remaining links without enumerating candidate pairs.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm.components import connected_components
from tabknn.llm.expressions import column
from tabknn.llm.frames import (
    select_id_and_text,
    broadcast_if_small,
    configure_arrow_batch_size,
    unused_column_name,
    with_lookup_columns,
)
from tabknn.llm.kernels import prefixes, probing, shingles
from tabknn.runtime import materialize

# Bytes of input text per shingle-counting task.
_RANGE_BYTES = 16 << 20
# Target number of shingles per build-side block, and the minimum that each text counts toward that target.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 1 << 19, 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter
    document forms a single shingle. A document with null text or no words has an empty set and is never linked; nor is
    a row with a null id. Rows that share an id are treated as one document, which has the links of all its texts.

    Attributes:
        threshold: the minimum Jaccard similarity, from 0.5 to 1.
        class_limits: the document frequencies above which a shingle is indexed only in pairs, and only in triples.
            They do not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_limits: tuple[int, int] = prefixes.CLASS_LIMITS
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and a shingle needs a word"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its component)."""
        configure_arrow_batch_size(docs.sparkSession)
        texts = select_id_and_text(docs, self.id_column, self.text_column).withColumn(
            "digest", F.unhex(F.md5("text"))
        )
        join_keys = ["digest", "doc_id"]
        digests = materialize(
            texts.select(*join_keys, F.octet_length("text").alias("n_bytes"))
        )
        duplicates = (
            digests.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = broadcast_if_small(duplicates.drop("n"))
        representatives = texts.join(duplicates, "digest", "left").filter(
            "first_id IS NULL OR first_id = doc_id"
        )

        screened = self._screened(
            representatives.drop("first_id"), _total_bytes(digests)
        )
        screened = materialize(screened.dropDuplicates(["digest"]))
        candidate_keys = broadcast_if_small(
            screened.filter("may_link").select(*join_keys)
        )
        candidates = texts.join(candidate_keys, join_keys, "left_semi").distinct()
        signatures = materialize(
            self._signed(
                candidates,
                _total_bytes(digests.join(candidate_keys, join_keys, "left_semi")),
            )
        )

        digest_sizes = screened.selectExpr("digest", "doc_id AS first_id", "n_shingles")
        doc_sizes = materialize(
            digests.join(digest_sizes, "digest").select(
                "doc_id", "first_id", "n_shingles"
            )
        )
        exact_links = doc_sizes.filter("n_shingles > 0").select("doc_id", "first_id")
        groups = broadcast_if_small(
            connected_components(self._links(signatures).union(exact_links)).toDF(
                "doc_id", "root"
            )
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return doc_sizes.join(groups, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the lowest id, unchanged. All rows with a null id are kept."""
        count_column = unused_column_name(docs, "n_kept")
        doc_id = column(self.id_column)
        keep_counts = (
            self.components(docs)
            .dropna()
            .groupBy("doc_id")
            .agg(F.expr("count_if(doc_id = component_id) AS n"))
        )
        annotated = with_lookup_columns(
            docs,
            keep_counts.filter("n != 1"),
            {"doc_id": doc_id},
            lambda row: {count_column: row["n"]},
        )
        deduplicated_by_id = annotated.filter(F.col(count_column) > 1).dropDuplicates(
            [self.id_column]
        )
        return (
            annotated.filter(F.col(count_column).isNull())
            .union(deduplicated_by_id)
            .drop(count_column)
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _screened(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        threshold = self._fraction
        return self._with_counts(
            texts,
            n_bytes,
            lambda block, _: {"digest": block["digest"], "doc_id": block["doc_id"]},
            lambda counts: prefixes.flag_candidates(counts, threshold),
            "n_shingles bigint, digest binary, doc_id bigint, may_link boolean",
        )

    def _signed(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        threshold = self._fraction
        class_limits = self.class_limits
        return self._with_counts(
            texts,
            n_bytes,
            lambda block, block_shingles: {
                "doc_id": block["doc_id"],
                "shingles": prefixes.to_shingle_sets(block_shingles),
            },
            lambda counts: prefixes.build_postings(counts, threshold, class_limits),
            prefixes.POSTING_SCHEMA,
        )

    def _with_counts(
        self,
        texts: DataFrame,
        n_bytes: int,
        describe: Callable[[pa.RecordBatch, shingles.Shingles], dict],
        finalize: Callable[[shingles.ShingleCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count shingles across all texts, then apply ``finalize`` to each block's counts and ``describe`` columns."""
        n_words = self.shingle_words
        n_ranges = math.ceil((n_bytes + 1) / _RANGE_BYTES)
        emit_requests = partial(
            shingles.ask, n_words=n_words, n_ranges=n_ranges, describe=describe
        )
        # Sort so that a retried task deterministically rebuilds the same blocks.
        requests = texts.sortWithinPartitions("doc_id", "digest").mapInArrow(
            emit_requests, shingles.PACKET_SCHEMA
        )
        responses = requests.groupBy("range").applyInArrow(
            lambda packets: shingles.aggregate_range_counts(packets),
            shingles.PACKET_SCHEMA,
        )
        return responses.groupBy("block").applyInArrow(
            lambda packets: finalize(shingles.gather_block_counts(packets)), schema
        )

    def _links(self, signatures: DataFrame) -> DataFrame:
        """Return enough links (``a``, ``b``) to connect all similar shingle sets."""
        shingle_sets = signatures.select("doc_id", "shingles")
        postings = signatures.select(
            "doc_id",
            F.size("shingles"),
            F.inline(F.arrays_zip("signatures", "reaches")),
        )
        postings = postings.toDF("doc_id", "size", "signature", "reach")

        # In each bucket, the document with the fewest rarer shingles is the most likely source of the others.
        leader = F.max_by("doc_id", F.struct(F.col("reach") / F.col("size"), "doc_id"))
        buckets = postings.groupBy("signature").agg(
            leader.alias("leader"),
            F.min("size").alias("least"),
            F.count("*").alias("n"),
        )
        postings = postings.join(
            broadcast_if_small(buckets.filter("n > 1").drop("n")), "signature"
        )
        postings = materialize(
            postings.filter(self._suffices("reach", "size", "least")).drop("least")
        )
        votes = postings.filter("doc_id != leader").groupBy("doc_id", "leader").count()
        best_candidates = votes.groupBy("doc_id").agg(
            F.max_by("leader", F.struct("count", "leader"))
        )
        initial_links = materialize(self._verified(best_candidates, shingle_sets))

        groups = broadcast_if_small(
            connected_components(initial_links).toDF("doc_id", "group")
        )
        grouped_postings = postings.join(groups, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id")
        )
        return initial_links.union(self._links_across(grouped_postings, signatures))

    def _links_across(self, postings: DataFrame, signatures: DataFrame) -> DataFrame:
        """Find the links between groups that share a signature.

        Documents with such signatures are partitioned into build-side blocks of bounded size, with each signature
        spread over as few blocks as its size requires. Only documents outside a signature's largest group probe those
        blocks, and they do so once per block rather than once per candidate.
        """
        group_counts = (
            postings.groupBy("signature", "group").count().groupBy("signature")
        )
        largest_group = F.max_by("group", F.struct("count", "group")).alias("largest")
        buckets = group_counts.agg(
            largest_group, F.sum("count").alias("n"), F.count("*").alias("n_groups")
        ).filter("n_groups > 1")
        shared_postings = materialize(
            postings.join(broadcast_if_small(buckets.drop("n_groups")), "signature")
        )

        weight = F.expr(
            f"greatest(max(size), {_LEAST_SHINGLES}) / {_BLOCK_SHINGLES} AS weight"
        )
        doc_weights = materialize(
            shared_postings.groupBy("doc_id", "group").agg(
                weight, F.expr("max(struct(n, signature)) AS top")
            )
        )
        (n_blocks,) = doc_weights.selectExpr("coalesce(ceil(sum(weight)), 1)").first()
        salt = "pmod(xxhash64(doc_id), ceil(4 * top.n * weight))"
        build_side = doc_weights.selectExpr(
            "doc_id",
            "group",
            f"pmod(xxhash64(top.signature, {salt}), {n_blocks}) AS block",
        )

        block_stats = shared_postings.join(
            broadcast_if_small(build_side.drop("group")), "doc_id"
        ).groupBy("signature", "block")
        block_stats = block_stats.agg(
            F.expr("max(reach) AS best_reach"),
            F.expr("min(size) AS least_size"),
            F.expr("min(group) AS lowest_group"),
            F.expr("bool_or(group = largest) AS has_largest"),
        )
        probe_side = shared_postings.filter("group != largest").join(
            broadcast_if_small(block_stats), "signature"
        )
        can_match = self._suffices(F.least("reach", "best_reach"), "size", "least_size")
        probe_side = probe_side.filter("has_largest OR lowest_group < group").filter(
            can_match
        )

        assignments = build_side.selectExpr("doc_id", "group", "2 * block AS seat")
        assignments = assignments.union(
            probe_side.selectExpr("doc_id", "group", "2 * block + 1").distinct()
        )
        partitioned = (
            signatures.join(broadcast_if_small(assignments), "doc_id")
            .repartition(F.expr("seat div 2"))
            .sortWithinPartitions("seat")
        )
        return partitioned.mapInArrow(
            partial(probing.link_blocks, threshold=self._fraction), "a bigint, b bigint"
        )

    def _verified(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Keep the id pairs that meet the similarity threshold. Only the sets referenced by a pair are shuffled."""
        pairs = materialize(
            pairs.toDF("a", "b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        joined = pairs
        for side in ("a", "b"):
            side_sets = shingle_sets.toDF(side, f"set_{side}").join(
                broadcast_if_small(pairs.select(side).distinct()), side, "left_semi"
            )
            joined = joined.join(side_sets.hint("merge"), side)
        overlap = F.size(F.array_intersect("set_a", "set_b"))
        return joined.filter(
            self._suffices(overlap, F.size("set_a"), F.size("set_b"))
        ).select("a", "b")

    def _suffices(self, *operands: Column | str) -> Column:
        """Test whether ``(overlap, size, other_size)`` meets the Jaccard threshold, in exact integer arithmetic."""
        overlap, size, other_size = (
            (F.col(col) if isinstance(col, str) else col).cast("bigint")
            for col in operands
        )
        numerator, denominator = self._fraction.as_integer_ratio()
        return (numerator + denominator) * overlap >= numerator * (size + other_size)


def _total_bytes(df: DataFrame) -> int:
    return df.agg(F.sum("n_bytes")).first()[0] or 0
