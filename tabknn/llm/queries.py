"""Report queries that apply each corpus operator to a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.llm.embedding_dedup import find_near_duplicate_vectors
from tabknn.llm.expressions import is_held_out
from tabknn.llm.frames import broadcast_if_small
from tabknn.llm.html_text import TextExtractor
from tabknn.llm.jaccard import JaccardJoin
from tabknn.llm.language_model import LanguageModel
from tabknn.llm.line_dedup import dedup_lines
from tabknn.llm.mixing import MixturePlan, cyclic_weights, document_sizes
from tabknn.llm.packing import pack_pieces, tokenize_pieces
from tabknn.llm.quality import QualityClassifier
from tabknn.runtime import materialize, new_work_folder
from tabknn.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
# Each model holds out one in N documents, where N is its number of folds.
LANGUAGE_MODEL_FOLDS = 5
QUALITY_FOLDS = 3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models fit on the training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("bigint")}
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine threshold of 0.95, its duplicate group, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a classifier using good documents outside the holdout set as positives and all documents as unlabelled."""
    positives = labels.filter(
        (F.col("quality") == 1) & ~is_held_out(F.col("doc_id"), QUALITY_FOLDS)
    )
    return QualityClassifier.fit(
        docs.join(
            broadcast_if_small(positives.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        ),
        docs,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    held_out = is_held_out(F.col("doc_id"), QUALITY_FOLDS)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = TextExtractor.default().extract(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of its remaining text."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    sizes = materialize(document_sizes(read_table(spark, data_dir, "documents")))
    allocations = MixturePlan.fit(sizes, cyclic_weights(SOURCE_WEIGHTS)).allot(sizes)
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences, with its token ids replaced by a checksum."""
    return pack_pieces(
        tokenize_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(read_table(spark, data_dir, "documents"))
