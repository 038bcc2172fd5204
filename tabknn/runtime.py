"""Spark session utilities shared by all jobs: size limits, checkpointing and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, fields
from threading import Thread
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tabknn.functions.sqltext import quote
from tabknn.sources import files

Result = TypeVar("Result")

CONFIG_PREFIX = "spark.tabknn."

_OBSERVATION_TIMEOUT_SECONDS = 30
# The minimum data size that justifies a repartition, and a partition size that Spark will not coalesce.
_MIN_REPARTITION_BYTES = 256 << 10
_TARGET_PARTITION_BYTES = 4 << 20

_intermediate_frames: ContextVar[list[DataFrame] | None] = ContextVar(
    "interim_frames", default=None
)


@dataclass(frozen=True)
class Limits:
    """Size thresholds used to choose between execution plans. They do not affect exact results.

    Each can be overridden by a session config such as ``spark.tabknn.cell_rows``.

    Attributes:
        broadcast_bytes: maximum measured size of a table to broadcast.
        key_rows: maximum rows per join key in one task before the key is salted.
        sort_rows: number of keys that one task sorts to find a split point.
        cell_rows: target number of distinct points per search cell. Keep it above eight times the largest k.
        cell_bytes: target size of a search cell; applies when large points reach it before ``cell_rows``.
        bucket_rows: maximum target number of vectors per bucket of a random partition, capped by ``cell_rows``.
        cell_fanout: size ratio between a cell of the search tree and each of its children.
        tile_queries: maximum queries that one task compares with one cell before the cell is salted, unless the cell
            has more points than that.
        scan_queries: maximum number of queries to answer with a single scan instead of an index.
        rewrite_bytes: maximum size of a stored table that is fully rewritten on every merge.
        kept_versions: number of recent versions that a streaming job retains for each of its tables.
        concurrent_jobs: maximum number of independent Spark jobs submitted concurrently.
    """

    broadcast_bytes: int = 64 << 20
    key_rows: int = 1_000_000
    sort_rows: int = 10_000
    cell_rows: int = 131_072
    cell_bytes: int = 32 << 20
    bucket_rows: int = 4096
    cell_fanout: int = 256
    tile_queries: int = 32_768
    scan_queries: int = 64
    rewrite_bytes: int = 16 << 20
    kept_versions: int = 8
    concurrent_jobs: int = 6

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(CONFIG_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


class SizedFrame(NamedTuple):
    """A materialized DataFrame with its row count and its uncompressed size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    def on_all_cores(self) -> DataFrame:
        """Repartition a small result across all cores, as Spark gives it too few partitions for CPU-heavy steps."""
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        should_repartition = (
            _MIN_REPARTITION_BYTES < self.n_bytes < n_cores * _TARGET_PARTITION_BYTES
        )
        return self.frame.repartition(n_cores) if should_repartition else self.frame


def as_dataframe(frame: DataFrame | SizedFrame) -> DataFrame:
    """Unwrap a ``SizedFrame``, or return a plain DataFrame unchanged."""
    return frame.frame if isinstance(frame, SizedFrame) else frame


def inherit_size(
    source: DataFrame | SizedFrame, projection: DataFrame
) -> DataFrame | SizedFrame:
    """Return ``projection`` with the size of ``source``, if known, so that it is not materialized again."""
    return (
        source._replace(frame=projection)
        if isinstance(source, SizedFrame)
        else projection
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tabknn-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, frees_shuffles: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so that it is computed once and survives executor loss.

    Spark keeps upstream shuffle files until the driver's next garbage collection; ``frees_shuffles`` removes them now.
    """
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if frees_shuffles:
        frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    if (intermediates := _intermediate_frames.get()) is not None:
        intermediates.append(checkpointed_df)
    return checkpointed_df


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate checkpoints that it created.

    This keeps storage from growing with each loop iteration. The intermediate DataFrames must not be used afterwards.
    """
    intermediates, context = [], copy_context()
    context.run(_intermediate_frames.set, intermediates)
    result = materialize(context.run(build_fn))
    for frame in intermediates:
        checkpoint_path = (
            frame._jdf.queryExecution().logical().rdd().getCheckpointFile()
        )
        if checkpoint_path.isDefined():
            files.remove(result.sparkSession, checkpoint_path.get())
    return result


def materialize_with_size(
    frame: DataFrame | SizedFrame, frees_shuffles: bool = False
) -> SizedFrame:
    """Materialize a DataFrame and measure its size in the same pass. A ``SizedFrame`` is returned unchanged."""
    if isinstance(frame, SizedFrame):
        return frame
    size_aggs = _size_aggregates(frame)
    observation = Observation()
    checkpointed_df = materialize(
        frame.observe(observation, *size_aggs), frees_shuffles
    )
    size = _await_observation(observation) or checkpointed_df.agg(*size_aggs).first()
    return SizedFrame(checkpointed_df, size["n_rows"], size["n_bytes"] or 0)


def measure_stored(frame: DataFrame) -> SizedFrame:
    """Measure a table that is backed by immutable files and so does not need to be materialized."""
    size = frame.agg(*_size_aggregates(frame)).first()
    return SizedFrame(frame, size["n_rows"], size["n_bytes"] or 0)


def _size_aggregates(frame: DataFrame) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _byte_size_expr(quote(field.name), field.dataType) for field in frame.schema
    )
    return F.expr("count(*) AS n_rows"), F.expr(f"sum({row_bytes}) AS n_bytes")


def _await_observation(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout. Spark may drop the listener event that carries them."""
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return metrics


def _byte_size_expr(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_expr(f"{expr}.{quote(f.name)}", f.dataType)
                    for f in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        element_bytes = (
            4 if isinstance(dtype.elementType, (FloatType, IntegerType)) else 8
        )
        return f"16L + {element_bytes}L * coalesce(array_size({expr}), 0)"
    if isinstance(dtype, (ArrayType, MapType, VariantType)):
        return _byte_size_expr(f"cast({expr} AS string)", StringType())
    return "8L"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent functions that trigger Spark jobs in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(Limits.of(spark).concurrent_jobs) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or report rows, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
