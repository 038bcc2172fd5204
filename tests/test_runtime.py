"""Tests for checkpoint storage, size estimation, concurrent jobs and executor-side dependencies."""

import ast
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from tabknn import kernels
from tabknn.operators.sampling import split_train_test
from tabknn.runtime import (
    Limits,
    run_concurrently,
    materialize,
    materialize_with_size,
    get_shared_folder,
)
from tests.conftest import TIGHT_LIMITS


def session_without_checkpoints(master, checkpoint_dir_conf):
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir_conf})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints("yarn", None))

    session = session_without_checkpoints("yarn", "hdfs:///scratch")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_materialize_truncates_lineage_without_caching(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("a\nb")
    df = materialize(spark.read.text(str(source_path)))
    source_path.unlink()
    assert sorted(df.collect()) == [("a",), ("b",)]
    assert not df.is_cached


def test_size_estimate_includes_full_length_of_strings_and_arrays(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000)", "struct(array_repeat(id, 500))", "array(repeat('é', 1000))"
    )
    materialized = materialize_with_size(df)
    assert materialized.n_rows == 10 and 70_000 <= materialized.n_bytes <= 71_000
    assert materialize_with_size(df.filter("false"))[1:] == (0, 0)


def test_size_is_recomputed_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", {})
    assert materialize_with_size(spark.range(10))[1:] == (10, 80)


def test_task_retries_do_not_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    split = split_train_test(
        spark.range(1000).mapInArrow(fail_first_attempt, "id long")
    )
    assert (
        split.sizes
        == dict(split.rows.groupBy("split").count().collect())
        == {"train": 800, "test": 200}
    )


def test_limits_are_read_from_session_config(spark, tight):
    assert (Limits.of(spark), Limits.of(tight)) == (Limits(), Limits(**TIGHT_LIMITS))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(8)]) == list(
        range(8)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.parametrize(
    "module",
    sorted(Path(kernels.__file__).parent.glob("*.py")),
    ids=lambda path: path.stem,
)
def test_kernels_do_not_import_other_tabknn_packages(module):
    imported_modules = [
        node.module
        for node in ast.walk(ast.parse(module.read_text()))
        if isinstance(node, ast.ImportFrom)
    ]
    assert all(
        name.startswith("tabknn.kernels")
        for name in imported_modules
        if name.startswith("tabknn")
    )
