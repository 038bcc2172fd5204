"""File system helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import compress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FILES_PER_THREAD, _MOST_THREADS = 100, 64


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_paths_containing(spark: SparkSession, folder: str, word: str) -> list[str]:
    """Return the glob-escaped paths of the non-hidden files and subfolders whose names contain ``word``."""
    names = [
        name
        for name in children(spark, folder)
        if word in name and not name.startswith(("_", "."))
    ]
    if not names:
        raise FileNotFoundError(f"nothing in {folder} has {word!r} in its name")
    return [f"{folder}/{escape_glob(name)}" for name in names]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def filter_by_content_prefix(
    spark: SparkSession, paths: list[str], start: bytes
) -> list[str]:
    """Return the files whose decompressed content begins with ``start``. Only that prefix is read."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def has_prefix(path: str) -> bool:
        hadoop_path = path_class(path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        with closing(codec.createInputStream(stream) if codec else stream) as content:
            return content.readNBytes(len(start)) == start

    with ThreadPoolExecutor(
        min(1 + len(paths) // _FILES_PER_THREAD, _MOST_THREADS)
    ) as pool:
        return list(compress(paths, pool.map(has_prefix, paths)))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def compute_fingerprint(
    spark: SparkSession, paths: list[str], settings: object = None
) -> str:
    """Return a short hash identifying a run, which changes whenever the input files or ``settings`` change."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_stats = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((tuple(file_stats), settings)).encode()).hexdigest()[:16]
