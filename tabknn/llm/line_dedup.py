"""Deduplicates lines across documents, using LSM-style sorted runs of line hashes. Uses SQL functions only.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. For each key's hash, the runs record how
many documents contain it and which of them keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.functions.sqltext import literal
from tabknn.llm.expressions import (
    WHITE_SPACE,
    column,
    bind_once,
    lower_ascii,
    range_bucket,
    text_or_empty,
)
from tabknn.llm.frames import (
    select_id_and_text,
    broadcast_if_small,
    compute_range_bounds,
    get_shuffle_partitions,
    unique_name,
    with_lookup_columns,
)
from tabknn.runtime import create_local_dataframe, materialize, new_work_folder
from tabknn.sources.store import MORE, CommitLog

_RUN_SCHEMA = "line_hash binary, keeper bigint, n_docs bigint"


class SortedRun(NamedTuple):
    """A folder with one Parquet file per hash bucket, sorted by hash."""

    level: int
    buckets: int
    batch: str
    folder: str


class LineHashStore:
    """The line hashes of all ingested batches, persisted under a path so that later jobs can append to them.

    Each batch is written as a level-0 run, and ``fanout`` runs of one level are compacted into one run of the next, so
    a hash is rewritten once per level. All runs share the same bucketing, so merge-joining a new batch against them
    shuffles only the batch. A run is committed only once fully written, so an interrupted job is safe to rerun.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark, self._fanout = spark, fanout
        self._commits = CommitLog(spark, path)
        self._buckets = next(
            (run.buckets for run in self._written()), get_shuffle_partitions(spark)
        )

    @property
    def runs(self) -> list[SortedRun]:
        """The runs not yet superseded by compaction, oldest first."""
        live_runs = []
        for run in self._written():
            live_runs = [
                *(older for older in live_runs if older.level != run.level - 1),
                run,
            ]
        return live_runs

    def add(self, batch: str, lines: DataFrame) -> None:
        """Ingest the ``hash_lines`` output for new documents, unless a batch with this name was already ingested.

        A new key is assigned to the largest ``doc_id`` in the batch that contains it. Existing keys only have their
        count incremented.
        """
        if all(run.batch != batch for run in self._written()):
            new_keys = lines.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))
            for run in self.runs:
                new_keys = new_keys.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            counts = lines.groupBy("line_hash").agg(
                F.count_distinct(F.struct("doc_id")).alias("n_docs")
            )
            self._write(
                0, batch, new_keys.unionByName(counts, allowMissingColumns=True)
            )
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self._fanout
        ):
            self._write(level_runs[0].level + 1, batch, self._read_all(level_runs))

    def shared_keys(self, min_docs: int) -> DataFrame:
        """Return ``line_hash``, ``keeper`` and ``n_docs`` for the keys found in at least ``min_docs`` documents."""
        return _merge_entries(self._read_all(self.runs)).filter(
            F.col("n_docs") >= min_docs
        )

    def _written(self) -> Iterable[SortedRun]:
        for commit in self._commits.history:
            level, buckets, batch = commit.load.split("-", 2)
            yield SortedRun(int(level), int(buckets), batch, commit.folder)

    def _read_all(self, runs: list[SortedRun]) -> DataFrame:
        """Read runs as plain Parquet files, because Spark 4.1 wrongly treats a union of bucketed scans as bucketed."""
        if not runs:
            return create_local_dataframe(self._spark, [], _RUN_SCHEMA)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(run.folder for run in runs)
        )

    # Spark keeps bucketing metadata only in the catalog, so register a run as an external table to open or write it.
    def _read(self, run: SortedRun) -> DataFrame:
        table = unique_name("line_run")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {literal(run.folder)}"
        )
        df = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return df

    def _write(self, level: int, batch: str, entries: DataFrame) -> None:
        table = unique_name("line_run")
        merged = _merge_entries(entries.repartition(self._buckets, "line_hash"))
        with self._commits.writing(MORE, f"{level}-{self._buckets}-{batch}") as folder:
            writer = merged.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=folder)
            self._spark.sql(f"DROP TABLE {table}")


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per hash. Only the entry from the batch that first saw a hash can have a ``keeper``."""
    return entries.groupBy("line_hash").agg(
        F.expr("first(keeper, true) AS keeper"), F.expr("sum(n_docs) AS n_docs")
    )


def hash_lines(
    docs: DataFrame,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``position`` and a 128-bit ``line_hash`` per line with a long enough key."""
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(lower_ascii(trimmed)))
    return (
        lines.filter(F.length(trimmed) >= min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def drop_lines(
    docs: DataFrame,
    lines: DataFrame,
    shared_keys: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each document the ``lines`` (from ``hash_lines``) whose key is shared and kept by another one."""
    duplicates = lines.join(broadcast_if_small(shared_keys), "line_hash").filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    drop_positions = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("position").alias("positions")
    )
    text = text_or_empty(text_column)

    def build_output_columns(matched: Column) -> dict[str, Column]:
        def join_remaining_lines(text_lines: Column) -> Column:
            keep_positions = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), matched["positions"]
            )
            return F.array_join(
                F.transform(keep_positions, lambda position: text_lines[position]), "\n"
            )

        return {
            text_column: F.when(matched.isNull(), text).otherwise(
                bind_once(F.split(text, "\n"), join_remaining_lines)
            ),
            "n_lines": F.size(F.split(text, "\n")).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(matched["positions"]), F.lit(0)).cast(
                "bigint"
            ),
        }

    return with_lookup_columns(
        docs,
        drop_positions,
        {"doc_id": column(id_column), "text_hash": F.xxhash64(text)},
        build_output_columns,
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines whose key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents.

    Documents are added to a new ``LineHashStore`` in ``batches`` descending id ranges, so the largest id containing a
    key keeps all its lines with that key. The result does not depend on the number of batches.

    Every input row is returned, with the cleaned text, ``n_lines`` (before dropping) and ``n_dropped``. A null or empty
    text counts as one empty line. Rows with the same id count as one document, and null is treated as the smallest id.
    """
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs, min_chars, id_column, text_column))
    bounds = compute_range_bounds(docs, column(id_column), batches)[:-1]
    store = LineHashStore(spark, new_work_folder(spark, "line-runs"))
    for batch in reversed(range(len(bounds) + 1)):
        store.add(
            f"range{batch}",
            lines.filter(range_bucket(F.col("doc_id"), bounds) == batch),
        )
    return drop_lines(docs, lines, store.shared_keys(min_docs), id_column, text_column)
