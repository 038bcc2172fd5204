"""Readers for incoming CSV files with positional, comma-separated, unquoted fields.

Files are read as text and parsed here. Spark's CSV reader would accept ``NaN``, padded and suffixed numbers, validate
only the columns that a query happens to use, and not report why it rejected a line.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import is_finite
from tabknn.operators.joins import LookupTable
from tabknn.runtime import run_concurrently, materialize
from tabknn.sources import files
from tabknn.sources.tables import RIDE_SCHEMA, WEATHER_SCHEMA, create_file_stream_reader

QUARANTINE_SCHEMA = "origin string, file_name string, raw_line string, reason string"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Fast-path patterns for the common format of each type. A matching field is valid, as it is too short to overflow.
_PLAIN_DECIMAL_PATTERN = r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+)?+"
_PLAIN_FIELD_PATTERNS = {
    "string": "[^,]*+",
    "bigint": "[0-9]{0,18}+",
    "float": _PLAIN_DECIMAL_PATTERN,
    "double": _PLAIN_DECIMAL_PATTERN,
}

_BYTE_ORDER_MARK = "\ufeff"

# A restored file is written in chunks, each in a partition "piece=<label>.<chunk number>". The label is the escaped
# file name, or its hash if it could exceed the directory name limit. A hidden table maps hashes back to file names.
_CHUNK_PATH_PATTERN = r"/piece=([^/]*)\.[0-9]+/part-[^/]*$"
_MAX_PLAIN_NAME_LENGTH = 70
_LONG_NAMES_PATH = "_long_names/table"
_LINES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class CsvLayout:
    """The ordered DDL schema of one CSV file type, and the ``origin`` its lines are tagged with."""

    origin: str
    schema: str
    time_field: str = "time_stamp"

    def judge(self, lines: DataFrame) -> DataFrame:
        """Parse and validate each ``raw_line``, adding its typed fields, ``origin`` and rejection ``reason``, if any.

        The reason is the first of ``header``, ``field_count``, ``bad_time`` and ``bad_number`` that applies. An empty
        field is null and never malformed. Blank lines (spaces only) are dropped. Supports streaming DataFrames.
        """
        fields = StructType.fromDDL(self.schema).fields
        field_exprs = {
            field.name: f"get(_fields, {i})" for i, field in enumerate(fields)
        }
        numeric_cols = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]

        def any_malformed_expr(names: list[str]) -> str:
            return " OR ".join(
                [
                    "false",
                    *(
                        f"{field_exprs[name]} != '' AND NOT {is_finite(quote(name))}"
                        for name in names
                    ),
                ]
            )

        reason_expr = f"""CASE
            WHEN raw_line = {literal(",".join(field_exprs))} THEN 'header'
            WHEN array_size(_fields) != {len(fields)} THEN 'field_count'
            WHEN {any_malformed_expr([name for name in numeric_cols if name == self.time_field])} THEN 'bad_time'
            WHEN {any_malformed_expr([name for name in numeric_cols if name != self.time_field])} THEN 'bad_number'
        END"""
        parsed_df = (
            lines.filter("trim(raw_line) != ''")
            .selectExpr("*", "split(raw_line, ',', -1) AS _fields")
            .selectExpr(
                "*",
                *(
                    f"{_cast_field_expr(field_exprs[f.name], f.dataType)} AS {quote(f.name)}"
                    for f in fields
                ),
            )
        )
        # The generator blocks predicate pushdown below the split, which would re-evaluate the split for every field.
        inline_expr = f"inline(array(struct({', '.join(map(quote, field_exprs))}, {reason_expr} AS reason)))"
        return parsed_df.selectExpr(
            f"{literal(self.origin)} AS origin", *map(quote, lines.columns), inline_expr
        )

    def bad_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines that ``judge`` rejects. A regex prefilter avoids parsing lines that are clearly valid."""
        fields = StructType.fromDDL(self.schema)
        valid_pattern = ",".join(
            _PLAIN_FIELD_PATTERNS.get(field.dataType.simpleString(), "")
            for field in fields
        )
        line = F.col("raw_line")
        candidates_df = lines.filter(
            ~line.rlike(rf"\A{valid_pattern}\z") | (line == ",".join(fields.names))
        )
        return (
            self.judge(candidates_df).filter("reason IS NOT NULL").drop(*fields.names)
        )


RIDE_LAYOUT = CsvLayout("ride", RIDE_SCHEMA)
WEATHER_LAYOUT = CsvLayout("weather", WEATHER_SCHEMA)


def _cast_field_expr(field_expr: str, data_type: DataType) -> str:
    if not isinstance(data_type, NumericType):
        return f"nullif({field_expr}, '')"
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return f"if({field_expr} RLIKE {literal(pattern)}, try_cast({field_expr} AS {data_type.simpleString()}), NULL)"


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.filter("reason IS NULL").drop("origin", "raw_line", "reason")


def read_lines(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` for every line of the files under a folder, or under ``paths`` within it.

    File names are relative to the folder. A byte order mark (BOM) is preserved in its file's first line.
    """
    text_df = spark.read.text(paths or folder, recursiveFileLookup=True)
    if not (bom_paths := _find_files_with_bom(text_df)):
        return _with_file_name(text_df, folder)
    lines = read_numbered_lines(spark, folder, bom_paths).drop("line_no")
    non_bom_paths = sorted(
        {files.escape_glob(unquote(uri)) for uri in text_df.inputFiles()}.difference(
            bom_paths
        )
    )
    return (
        lines.union(
            _with_file_name(
                spark.read.text(non_bom_paths, recursiveFileLookup=True), folder
            )
        )
        if non_bom_paths
        else lines
    )


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the path of each new file under a folder exactly once. See ``read_batch_lines``."""
    file_schema = spark.read.format("binaryFile").load([]).schema
    file_stream = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(file_schema)
        .load(folder)
    )
    return file_stream.select(F.lit(folder).alias("folder"), "path")


def read_batch_lines(batch: DataFrame) -> DataFrame:
    """Apply ``read_lines`` to the files in one micro-batch of ``stream_files``."""
    if new_files := batch.collect():
        return read_lines(
            batch.sparkSession,
            new_files[0].folder,
            [files.escape_glob(row.path) for row in new_files],
        )
    return batch.toDF("file_name", "raw_line")


def read_numbered_lines(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Read lines like ``read_lines``, adding a per-file ``line_no``. Large files are still read in parallel."""
    text_df = spark.read.text(paths or folder, recursiveFileLookup=True)
    split_exprs = (
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _offset",
    )
    lines = materialize(
        _with_file_name(
            text_df, folder, *split_exprs, "monotonically_increasing_id() AS _row_no"
        )
    )
    running_count = "sum(_size) OVER (PARTITION BY file_name ORDER BY _path, _offset)"
    bom_files_df = spark.read.load(
        _find_files_with_bom(text_df), "binaryFile", recursiveFileLookup=True
    )
    bom_df = bom_files_df.selectExpr(
        "_metadata.file_path AS _path",
        "0L AS _offset",
        f"'{_BYTE_ORDER_MARK}' AS _mark",
    )
    splits = (
        lines.groupBy("file_name", "_path", "_offset")
        .agg(F.expr("count(*) AS _size"), F.expr("min(_row_no) AS _first"))
        .join(bom_df, ["_path", "_offset"], "left")
        .selectExpr(
            "_path",
            "_offset",
            "_first",
            "_mark",
            f"{running_count} - _size AS _n_before",
        )
    )
    return (
        LookupTable(splits, ["_path", "_offset"])
        .join(lines)
        .selectExpr(
            "file_name",
            "_n_before + 1 + _row_no - _first AS line_no",
            "concat_ws('', if(_row_no = _first, _mark, NULL), raw_line) AS raw_line",
        )
    )


def restore_files(archive_df: DataFrame, folder: str) -> None:
    """Write archived lines unchanged to a new folder that ``read_lines`` reads like the original files."""
    escaped_name = "translate(replace(url_encode(file_name), '*', '%2A'), '%', '~')"
    is_long = f"octet_length(file_name) > {_MAX_PLAIN_NAME_LENGTH}"
    label = f"if({is_long}, concat('~~', sha2(file_name, 256)), {escaped_name})"
    chunk_no = f"lpad(abs(line_no div {_LINES_PER_CHUNK}), 13, '0')"
    writer = (
        archive_df.selectExpr(
            f"concat({label}, '.', {chunk_no}) AS piece", "line_no", "raw_line"
        )
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
        .write.partitionBy("piece")
    )
    long_names = archive_df.filter(is_long).selectExpr(
        f"{label} AS _label", "file_name AS _long_name"
    )
    _, all_names_short = run_concurrently(
        archive_df.sparkSession, [lambda: writer.text(folder), long_names.isEmpty]
    )
    if not all_names_short:
        long_names.distinct().write.parquet(f"{folder}/{_LONG_NAMES_PATH}")


def _find_files_with_bom(text_df: DataFrame) -> list[str]:
    """Return the input files that start with a byte order mark, which Spark's text reader silently strips."""
    paths = [unquote(uri) for uri in text_df.inputFiles()]
    return [
        files.escape_glob(path)
        for path in files.filter_by_content_prefix(
            text_df.sparkSession, paths, _BYTE_ORDER_MARK.encode()
        )
    ]


def _with_file_name(text_df: DataFrame, folder: str, *extra_exprs: str) -> DataFrame:
    spark = text_df.sparkSession
    prefix_pattern = rf"^[^/]*(//[^/]*)?+(/[^/]+){{0,{files.depth(spark, folder)}}}/"
    relative_path = f"replace(regexp_replace(_metadata.file_path, {literal(prefix_pattern)}, ''), '+', '%2B')"
    label = f"regexp_extract(_metadata.file_path, {literal(_CHUNK_PATH_PATTERN)})"
    name = f"url_decode(if(contains(_metadata.file_path, '/piece='), translate({label}, '~', '%'), {relative_path}))"
    lines = text_df.selectExpr(
        f"{name} AS file_name", "value AS raw_line", *extra_exprs, f"{label} AS _label"
    )
    long_name_dirs = {
        unquote(uri).rpartition("/piece=~~")[0] for uri in text_df.inputFiles()
    } - {""}
    if long_name_dirs:
        long_names = spark.read.parquet(
            *(
                f"{files.escape_glob(parent)}/{_LONG_NAMES_PATH}"
                for parent in long_name_dirs
            )
        ).distinct()
        lines = LookupTable(long_names, ["_label"]).join(lines, "left")
        lines = lines.withColumn("file_name", F.coalesce("_long_name", "file_name"))
    return lines.drop("_label", "_long_name")
