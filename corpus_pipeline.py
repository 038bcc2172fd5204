"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, mixing and packing.

Each stage takes the session, the output of the previous stage and the table directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.llm.jaccard import JaccardJoin
from tabknn.llm.line_dedup import dedup_lines
from tabknn.llm.mixing import MixturePlan, cyclic_weights, document_sizes
from tabknn.llm.queries import SOURCE_WEIGHTS, fit_quality_classifier, packing_layout
from tabknn.runtime import materialize, new_work_folder
from tabknn.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. Documents are retained even if they become empty."""
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    columns = {name: F.col("given")[name] for name in docs.columns}
    for name, updated_col in {
        "text": F.col("text"),
        "n_chars": F.length("text"),
    }.items():
        if name in columns:
            columns[name] = F.when(F.col("n_dropped") > 0, updated_col).otherwise(
                columns[name]
            )
    return deduped_df.select(*columns.values()).toDF(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Repeated documents keep their id."""
    return MixturePlan.fit(
        materialize(document_sizes(docs)), cyclic_weights(SOURCE_WEIGHTS)
    ).emit(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated documents, into sequences of 1,024 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
