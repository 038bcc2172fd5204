"""Scores texts with a context-mixing language model and a unigram baseline.

Training uses the full corpus. Word counts are computed with a shuffle. In-word and word-start events, along with the
bigrams for the match model, are aggregated into a count table that stays in Spark and grows with the corpus. An online
mixer is trained on each event partition, and the mixers are averaged. Scoring joins the texts to the table, one key
type at a time. The most frequent words are looked up once and broadcast; the rest are looked up by each text block that
contains them. See ``kernels.context_mixing`` and ``kernels.matching`` for the model itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabknn.llm import count_tables
from tabknn.llm.count_tables import LookupFn, Batches, PartitionedRecords, read_records
from tabknn.llm.expressions import text_or_empty
from tabknn.llm.frames import select_id_and_text, configure_arrow_batch_size
from tabknn.llm.kernels import context_mixing, matching
from tabknn.llm.kernels.arrays import segment_sums, slices_by_size, iter_text_blocks
from tabknn.llm.kernels.context_mixing import (
    BitCounts,
    PartitionCounts,
    ByteEvents,
    Mixer,
    InWordEvents,
    extract_word_starts,
)
from tabknn.llm.kernels.matching import BigramCounts, Bigrams
from tabknn.llm.kernels.records import (
    argsort_records,
    argsort_by_partition,
    distinct,
    summed,
)
from tabknn.llm.kernels.tokens import TokenBlock, RankEncoder, Tokens, tokenize
from tabknn.runtime import materialize, materialize_with_cleanup, materialize_with_size

_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, n_bytes long, bits double, n_known long, gain double"
)
_FACTS_SCHEMA = "first_rank long, facts binary"
_LONGEST_FREQUENT_WORD = 32
_FREQUENT_WORDS_PER_BLOCK = 100_000
_COUNTS_PER_TASK = 1_000_000
# Bytes of text, and of vocabulary words, that a task processes at a time. Larger blocks contain more duplicates.
_TEXT_BYTES, _SPELLED_BYTES = 8 << 20, 2 << 20
# Size of a table partition, in tokens plus bytes of distinct words. Each of those produces at most one event.
_PART_SIZE = 1_000_000
# Every block sends a row to every partition, so when there are many partitions, bundle up to this many together.
_PARTS_PER_BUNDLE = 3
_N_VECTOR_PARTS = 64
# Number of passes for joining blocks to their lookup results, since each pass's shuffle is a second copy of both.
_N_TURNS = 2


@dataclass(frozen=True)
class LanguageModel:
    """The context-mixing and unigram models, trained on the same texts.

    A text's tokens are its words, with A-Z lowercased, followed by an end token; a null or empty text has only the end
    token. With no training data, every binary prediction has probability 0.5 and every word is out of vocabulary.

    Attributes:
        table: event counts in ``n_parts`` partitions, and unigram and repeated bigram counts in another ``n_parts``,
            all keyed by 64-bit hashes; see ``count_tables``.
        short_counts: the counts of the short contexts shared by all partitions.
        vocabulary: each distinct training ``word`` (the end token is the empty string) with its count ``n``.
        n_tokens: the number of training tokens.
        n_words: the number of distinct training tokens.
    """

    n_parts: int
    table: DataFrame
    short_counts: Broadcast[BitCounts]
    mixer: Mixer
    vocabulary: DataFrame
    frequent_words: Broadcast[pa.Table]
    short_keys: Broadcast[RankEncoder]
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        broadcast_words: int = 500_000,
        text_column: str = "text",
    ) -> LanguageModel:
        """Train on every row, including duplicates.

        Args:
            broadcast_words: the maximum number of vocabulary words to broadcast. Does not affect the results.
        """
        configure_arrow_batch_size(docs.sparkSession)
        sc = docs.sparkSession.sparkContext
        texts = docs.select(text_or_empty(text_column).alias("text"))
        block_counts = texts.mapInArrow(_count_words_per_block, "word string, n bigint")
        # Counts are already aggregated per block, so a map-side combine would cost more than it saves.
        materialized = materialize_with_size(
            block_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n")),
            frees_shuffles=True,
        )
        # Sorting groups words with common prefixes, so each prefix's events are generated and shuffled only once.
        n_ranges = max(sc.defaultParallelism, materialized.n_rows // _COUNTS_PER_TASK)
        sorted_words = materialized.frame.repartitionByRange(
            n_ranges, "word"
        ).sortWithinPartitions("word")

        vocabulary = materialized.frame
        log2_bucket = F.length(F.bin("n"))
        histogram = sorted(
            vocabulary.groupBy(log2_bucket).agg(F.count("*"), F.sum("n")).collect(),
            reverse=True,
        )
        cumulative_words = accumulate(n_words for _, n_words, _ in histogram)
        broadcast_buckets = [
            row[0]
            for row, n_words in zip(histogram, cumulative_words)
            if n_words <= broadcast_words
        ]
        frequent = vocabulary.filter(
            log2_bucket.isin(broadcast_buckets)
            & (F.octet_length("word") <= _LONGEST_FREQUENT_WORD)
        )
        n_words, n_tokens = (sum(row[index] for row in histogram) for index in (1, 2))
        frequent_words = sc.broadcast(frequent.toArrow().sort_by([("n", "descending")]))
        encoder = sc.broadcast(
            RankEncoder(frequent_words.value["word"].combine_chunks())
        )

        n_parts = max(
            sc.defaultParallelism, (n_tokens + materialized.n_bytes) // _PART_SIZE
        )
        part_router = _PartitionRouter(n_parts, n_parts)
        bundle_router = _PartitionRouter.in_bundles(n_parts, sc.defaultParallelism)

        def emit_word_records(batches: Batches) -> Iterator[PartitionedRecords]:
            for rows in _iter_word_blocks(batches):
                in_word_events = InWordEvents(rows["word"])
                counts = rows["n"].to_numpy()
                yield bundle_router.events(
                    np.vstack([in_word_events.records, in_word_events.spread(counts)])
                )
                yield bundle_router.pairs(
                    matching.unigram_records(encoder.value.of(rows["word"]), counts)
                )

        def emit_boundary_records(batches: Batches) -> Iterator[PartitionedRecords]:
            for block in iter_text_blocks(batches, _TEXT_BYTES):
                tokens, keys = encoder.value.ordered(tokenize(block["text"]))
                word_starts, event_indices = extract_word_starts(tokens, keys)
                yield bundle_router.events(
                    np.vstack([word_starts, np.bincount(event_indices)])
                )
                yield bundle_router.pairs(Bigrams(tokens, keys).counted())

        def finalize_partition(part: int, sums: np.ndarray) -> PartitionedRecords:
            if part < n_parts:
                records, parts = part_router.events(encoder.value.expanded(sums, 1))
            else:
                bigrams, parts = part_router.pairs(
                    matching.prune_singleton_bigrams(sums)
                )
                records = encoder.value.expanded(bigrams, 2)
            order = argsort_records(records)
            return records.take(order, axis=1), parts[order]

        partitioned = count_tables.deal(sorted_words, emit_word_records).union(
            count_tables.deal(texts, emit_boundary_records)
        )
        table = count_tables.aggregate_counts(partitioned, finalize_partition)
        short_counts, mixer = _fit_predictors(table.filter(F.col("part") < n_parts))
        return cls(
            n_parts,
            table,
            short_counts,
            mixer,
            vocabulary,
            frequent_words,
            encoder,
            n_tokens,
            n_words,
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score every input row, including those with null or duplicate ids. Identical texts get identical scores.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10
        probability under the unigram model with add-0.5 smoothing), ``score`` (the same under the mixing model) and
        ``bits_per_byte`` (the mixing model's bits divided by the token bytes, counting one separator per token).
        """
        scored = materialize_with_cleanup(
            partial(self._totals, select_id_and_text(docs, id_column, text_column))
        )
        oov_log_prob = math.log10(0.5 / (self.n_tokens + 0.5 * (self.n_words + 1)))
        return scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("n_tokens") * oov_log_prob + F.col("gain")).alias("base_score"),
            (F.col("bits") * -math.log10(2)).alias("score"),
            F.expr("bits / n_bytes AS bits_per_byte"),
        )

    def _totals(self, texts: DataFrame) -> DataFrame:
        """Compute one ``_SCORED_SCHEMA`` row per text."""
        sc = texts.sparkSession.sparkContext
        short_counts = self.short_counts
        mixer = self.mixer
        encoder = self.short_keys
        router = _PartitionRouter.in_bundles(self.n_parts, sc.defaultParallelism)
        table = self.table.withColumn("part", router.bundle_of(F.col("part")))
        events = table.filter(F.col("part") < self.n_parts)
        bigrams = table.filter(F.col("part") >= self.n_parts)
        blocks = self._blocks(texts)
        is_text_block = F.col("block") >= 0

        def make_key_extractor(
            get_keys: Callable[[_LookupKeys], PartitionedRecords],
        ) -> Callable[[bytes], PartitionedRecords]:
            return lambda block: get_keys(_LookupKeys(block, encoder.value, router))

        def make_cost_lookup(at_word_start: bool, records: np.ndarray) -> LookupFn:
            counts = PartitionCounts(
                short_counts.value,
                records.compress(
                    context_mixing.is_word_start(records) == at_word_start, axis=1
                ),
            )
            return lambda keys: _event_bit_costs(
                mixer, counts, encoder.value.expanded(keys, 1)
            ).view(np.int32)

        def make_count_lookup(records: np.ndarray) -> LookupFn:
            bigram_counts = BigramCounts(records)
            return lambda keys: bigram_counts.get(encoder.value.expanded(keys, 2))

        lookups = [
            count_tables.lookup_block_keys(
                blocks,
                events,
                make_key_extractor(_LookupKeys.in_words),
                partial(make_cost_lookup, False),
            ),
            count_tables.lookup_block_keys(
                blocks,
                bigrams,
                make_key_extractor(_LookupKeys.pairs),
                make_count_lookup,
            ),
            count_tables.lookup_block_keys(
                blocks,
                events,
                make_key_extractor(_LookupKeys.openings),
                partial(make_cost_lookup, True),
            ),
        ]

        def compute_word_stats(
            block: bytes, results: list[np.ndarray]
        ) -> pa.RecordBatch:
            lookup_keys = _LookupKeys(block, encoder.value, router)
            return pa.record_batch(
                {
                    "first_rank": lookup_keys.keys[:1],
                    "facts": [lookup_keys.facts(results)[0].tobytes()],
                }
            )

        stats_rows = sorted(
            count_tables.join_lookup_results(
                blocks, lookups, ~is_text_block, compute_word_stats, _FACTS_SCHEMA
            ).collect()
        )
        stats_by_rank = sc.broadcast(
            np.hstack([np.frombuffer(row.facts).reshape(3, -1) for row in stats_rows])
        )

        def score_block(block: bytes, results: list[np.ndarray]) -> pa.RecordBatch:
            return _LookupKeys(block, encoder.value, router).totals(
                results, stats_by_rank.value
            )

        pass_filters = (
            is_text_block & (F.pmod(F.xxhash64("block"), F.lit(_N_TURNS)) == n)
            for n in range(_N_TURNS)
        )
        scored = [
            count_tables.join_lookup_results(
                blocks, lookups, pass_filter, score_block, _SCORED_SCHEMA
            )
            for pass_filter in pass_filters
        ]
        return reduce(DataFrame.union, scored)

    def _blocks(self, texts: DataFrame) -> DataFrame:
        """Materialize the texts as packed blocks, plus blocks of frequent words with negative block ids."""
        encoder = self.short_keys
        n_ranks = len(self.short_keys.value.words)
        step = _FREQUENT_WORDS_PER_BLOCK

        def pack_text_blocks(batches: Batches) -> Iterator[bytes]:
            for rows in iter_text_blocks(batches, _TEXT_BYTES):
                yield TokenBlock.of_texts(
                    rows["doc_id"], rows["text"], encoder.value
                ).packed(encoder.value)

        def pack_word_blocks(batches: Batches) -> Iterator[bytes]:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                ranks = np.arange(start, min(start + step, n_ranks))
                yield TokenBlock.of_ranks(ranks, encoder.value).packed(encoder.value)

        start_ranks = texts.sparkSession.range(
            0, n_ranks, step, math.ceil(n_ranks / step)
        )
        word_blocks = count_tables.build_blocks(
            start_ranks, pack_word_blocks
        ).withColumn("block", F.bitwise_not("block"))
        return materialize(
            count_tables.build_blocks(texts, pack_text_blocks).union(word_blocks)
        )


@dataclass(frozen=True)
class _PartitionRouter:
    """Routes records to bundles of partitions. A bundle's id is the id of its first partition."""

    n_parts: int
    n_bundles: int

    @classmethod
    def in_bundles(cls, n_parts: int, n_cores: int) -> _PartitionRouter:
        """Create a router that bundles partitions only as long as several bundles per core remain."""
        return cls(
            n_parts,
            math.ceil(
                n_parts / min(max(n_parts // (4 * n_cores), 1), _PARTS_PER_BUNDLE)
            ),
        )

    def events(self, records: np.ndarray) -> PartitionedRecords:
        """Return the event records with their bundle ids."""
        return records, self._bundles(0).take(
            context_mixing.partition_events(records, self.n_parts)
        )

    def pairs(self, records: np.ndarray) -> PartitionedRecords:
        """Return the bigram records with their bundle ids."""
        return records, self._bundles(self.n_parts).take(
            matching.partition_bigrams(records, self.n_parts)
        )

    def bundle_of(self, part: Column) -> Column:
        """Return the bundle id of a stored event or bigram partition."""
        return part - part % self.n_parts + part % self.n_parts % self.n_bundles

    def _bundles(self, offset: int) -> np.ndarray:
        return (offset + np.arange(self.n_parts) % self.n_bundles).astype(
            np.min_scalar_type(offset + self.n_bundles)
        )


class _LookupKeys:
    """A packed block's count table lookup keys: in-word events, bigrams and word starts. Results use the same order."""

    def __init__(
        self, block: bytes, encoder: RankEncoder, router: _PartitionRouter
    ) -> None:
        self.doc_ids, self.tokens, self.keys, self._n_shared = TokenBlock.unpacked(
            block, encoder
        )
        self._dealer = router

    @cached_property
    def _spelling(self) -> InWordEvents:
        return InWordEvents(self.tokens.words[self._n_shared :])

    @cached_property
    def _pairs(self) -> Bigrams:
        return Bigrams(self.tokens, self.keys)

    @cached_property
    def _openings(self) -> tuple[np.ndarray, np.ndarray]:
        return extract_word_starts(self.tokens, self.keys)

    def in_words(self) -> PartitionedRecords:
        """Return the keys for the in-word events of non-shared words."""
        return self._dealer.events(self._spelling.records)

    def pairs(self) -> PartitionedRecords:
        """Return the keys for the bigrams and for the counts of non-shared words."""
        return self._dealer.pairs(self._pairs.asked(self._n_shared))

    def openings(self) -> PartitionedRecords:
        """Return the keys for the word-start events."""
        return self._dealer.events(self._openings[0])

    def facts(self, results: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the stats of non-shared words (a row of in-word bits, two rows of counts) and the bigram counts."""
        in_word_bits = self._spelling.collect(
            _restore_key_order(
                self.in_words(), results[0].astype(np.int32).view(np.float32)
            )
        )
        counts = _restore_key_order(self.pairs(), results[1])
        bigram_counts, word_counts = np.split(
            counts, [len(counts) - 2 * len(in_word_bits)]
        )
        return (
            np.vstack([in_word_bits, word_counts.reshape(2, len(in_word_bits))]),
            bigram_counts,
        )

    def totals(
        self, results: list[np.ndarray], stats_by_rank: np.ndarray
    ) -> pa.RecordBatch:
        """Compute ``_aggregate_text_scores`` from the lookup results and the ``facts`` of the frequent words."""
        local_stats, bigram_counts = self.facts(results)
        in_word_bits, word_counts, context_counts = np.hstack(
            [stats_by_rank.take(self.keys[: self._n_shared], axis=1), local_stats]
        )
        word_start_bits = _restore_key_order(
            self.openings(), results[2].astype(np.int32).view(np.float32)
        )
        byte_model_bits = word_start_bits.take(self._openings[1]) + in_word_bits.take(
            self.tokens.codes
        )
        bits = self._pairs.costs(
            np.concatenate([bigram_counts, word_counts, context_counts]),
            byte_model_bits,
        )
        return _aggregate_text_scores(
            pa.array(self.doc_ids, pa.int64()), self.tokens, bits, word_counts
        )


def _restore_key_order(keys: PartitionedRecords, results: np.ndarray) -> np.ndarray:
    """Reorder lookup results from partition order to the original key order."""
    reordered = np.empty_like(results)
    reordered[argsort_by_partition(keys[1])] = results
    return reordered


def _event_bit_costs(
    mixer: Mixer, counts: PartitionCounts, keys: np.ndarray
) -> np.ndarray:
    """Return each event's cost in bits. Events with the same last bytes are grouped, as they read the same counts."""
    events, inverse = distinct(keys)
    order = (
        np.sort((events[1] & 0x7FFFFFFF) << 32 | np.arange(events.shape[1]))
        & 0xFFFFFFFF
    )
    costs = np.empty(len(order), np.float32)
    costs[order] = mixer.costs(counts, ByteEvents.of(events.take(order, axis=1)))
    return costs[inverse]


def _count_words_per_block(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each ``word`` with its count ``n``, one batch per text block."""
    for block in iter_text_blocks(batches, _TEXT_BYTES):
        words, codes, _ = tokenize(block["text"])
        yield pa.record_batch({"word": words, "n": np.bincount(codes)})


def _iter_word_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch word counts into size-limited blocks. Small batches are merged so that more words share prefixes."""

    def split_by_size(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (
            rows[row_slice]
            for row_slice in slices_by_size(
                pc.binary_length(rows["word"]).to_numpy(), 2 * _SPELLED_BYTES, len(rows)
            )
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(rows["word"].nbytes for rows in buffered) >= _SPELLED_BYTES:
            yield from split_by_size(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield from split_by_size(pa.concat_batches(buffered))


def _fit_predictors(events: DataFrame) -> tuple[Broadcast[BitCounts], Mixer]:
    """Compute the shared short-context counts and train the mixer, from a table with one row per event partition."""
    columns = ["context", "byte", "n"]

    def count_short_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for records in read_records(batches):
            yield pa.record_batch(
                list(context_mixing.short_context_counts(records)), columns
            )

    partial_counts = events.mapInArrow(
        count_short_contexts, "context bigint, byte bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("context", "byte").agg(F.sum("n").alias("n")).toArrow()
    )
    short_counts = events.sparkSession.sparkContext.broadcast(
        BitCounts(np.stack([totals[name].to_numpy() for name in columns]))
    )

    def train_mixers(batches: Batches) -> np.ndarray:
        evidence = Mixer().evidence()
        for records in map(summed, read_records(batches)):
            mixer = Mixer()
            mixer.learn(
                PartitionCounts(short_counts.value, records),
                ByteEvents.of(records),
                records[2],
            )
            evidence += mixer.evidence()
        return evidence

    return short_counts, Mixer.from_evidence(_sum_over_partitions(events, train_mixers))


def _sum_over_partitions(
    rows: DataFrame, vector_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum one fixed-size vector per partition. The vectors are split into chunks, which are reduced with a shuffle."""
    zero_vector = vector_fn([])
    dtype = zero_vector.dtype
    schema = "part int, numbers binary"

    def to_batches(
        chunks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for part, values in chunks:
            yield pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "numbers": [values.astype(dtype).tobytes()],
                }
            )

    def sum_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, values in zip(batch["part"].to_pylist(), batch["numbers"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                ).astype(np.float64)
        return to_batches(sums.items())

    def emit_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        return to_batches(
            enumerate(np.array_split(vector_fn(batches), _N_VECTOR_PARTS))
        )

    vectors = rows.mapInArrow(emit_chunks, schema)
    sums = sorted(vectors.repartition("part").mapInArrow(sum_chunks, schema).collect())
    return (
        np.concatenate([np.frombuffer(values, dtype) for _, values in sums])
        if sums
        else zero_vector
    )


def _aggregate_text_scores(
    doc_ids: pa.Array, tokens: Tokens, bits: np.ndarray, word_counts: np.ndarray
) -> pa.RecordBatch:
    """Sum each text's bits, and its log10 probability gain over unknown words given the training ``word_counts``."""
    words, codes, offsets = tokens
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "n_bytes": segment_sums(
                pc.binary_length(words).to_numpy()[codes] + 1, offsets
            ),
            "bits": segment_sums(bits, offsets),
            "n_known": segment_sums((word_counts > 0).take(codes), offsets),
            "gain": segment_sums(np.log10(2 * word_counts + 1).take(codes), offsets),
        }
    )
