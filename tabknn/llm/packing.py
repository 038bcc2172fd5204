"""Packs tokenized documents into few training sequences, splitting only documents longer than one sequence."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabknn.llm.bin_plan import BinGroup, plan_bins
from tabknn.llm.frames import (
    select_id_and_text,
    broadcast_if_small,
    configure_arrow_batch_size,
)
from tabknn.llm.kernels.encoding import encode_pieces
from tabknn.runtime import create_local_dataframe, materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLOT_SCHEMA = "length bigint, first bigint, last bigint, first_sequence bigint, each bigint, first_offset bigint"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split the result into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token
    offset within the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text
    yields one piece containing only ``eos_token_id``. Rows with null or duplicate ids still yield their own pieces.

    Args:
        tokenizer_path: path to a ``tokenizers`` file on the driver. Defaults to the one in ``$TOKENIZER_DIR``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    path = Path(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        lambda batches: encode_pieces(
            batches, tokenizer_json.value, capacity, eos_token_id
        ),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that pieces are contiguous within each sequence.

    A single bin-packing plan covers the whole table, so no sequences are wasted at partition boundaries. ``plan_bins``
    builds it from a histogram of ``length`` with at most ``capacity`` entries. Each piece is then mapped to a slot by
    its rank among pieces of the same length. Ranks are computed per partition and then offset by cumulative counts, so
    a common length does not become a hot key.
    """
    position_columns = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("row")
    nested = pieces.select(
        F.struct("*").alias("piece"), F.col("length").cast("bigint"), *position_columns
    )
    materialized = materialize(nested)
    counts = materialize(materialized.groupBy("length", "part").count())
    plan = plan_bins(dict(counts.groupBy("length").sum("count").collect()), capacity)
    slots = create_local_dataframe(
        pieces.sparkSession, _plan_to_slots(plan), _SLOT_SCHEMA
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    )
    partition_offsets = broadcast_if_small(
        counts.select("length", "part", rank_offset.alias("before"))
    )
    ranked = materialized.withColumn("within", local_rank).join(
        partition_offsets, ["length", "part"]
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "before + within BETWEEN first AND last"
    )
    return assigned.select(
        *(
            F.col("piece")[name].alias(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        ),
        F.expr("first_sequence + (before + within - first) div each AS sequence_id"),
        F.expr("first_offset + (before + within - first) % each * length AS offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences with ``sequence_id``, ``length``, ``ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    length = F.sum("length").alias("length")
    return packed.groupBy("sequence_id").agg(
        length, ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _plan_to_slots(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows that map ranks ``first`` to ``last`` of a piece length to sequence positions."""
    n_assigned, n_sequences = Counter(), 0
    for length_counts, n_bins in plan:
        offset = 0
        for length, per_bin in length_counts.items():
            yield length, n_assigned[length], n_assigned[
                length
            ] + per_bin * n_bins - 1, n_sequences, per_bin, offset
            n_assigned[length] += per_bin * n_bins
            offset += per_bin * length
        n_sequences += n_bins
