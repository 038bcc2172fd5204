"""Test the corpus reports and pipeline against the provided test tables."""

import html
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tabknn.llm import queries, queries_sql
from tabknn.runtime import materialize
from tabknn.sources.tables import read_table
from tests.compare import check_report, run_sql
from tests.llm import test_jaccard, test_line_dedup, test_packing
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words


def table(name, data_dir, index_col):
    return (
        run_sql(f"FROM {name}", data_dir).to_pandas().set_index(index_col).sort_index()
    )


def report(report_fn, spark, data_dir, index_col="doc_id"):
    return report_fn(spark, data_dir).toPandas().set_index(index_col).sort_index()


@pytest.mark.parametrize("name", ["deduplicated_lines", "near_duplicate_groups"])
def test_report_matches_sql(spark, medium_tables, name):
    check_report(
        getattr(queries, name), getattr(queries_sql, name.upper()), spark, medium_tables
    )


def test_language_model_fits_only_on_training_folds(spark, small_tables):
    scores = report(queries.language_model_scores, spark, small_tables)
    docs = table("documents", small_tables, "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 1 for n in docs.index
    ]
    assert list(scores.n_tokens) == [len(words(text)) + 1 for text in docs.text]
    assert (
        set(scores.train_tokens)
        == {scores.n_tokens[~scores.held_out].sum()}
        == {scores.n_known[~scores.held_out].sum()}
    )
    assert scores.bits_per_byte[scores.held_out].median() < 3


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark):
    scores = report(
        queries.language_model_scores,
        spark,
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
    )
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > 0.97 * held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 2 / 3


def test_quality_predictions_match_held_out_labels(spark, medium_tables):
    labels = table("labels", medium_tables, "doc_id")
    scores = report(queries.quality_scores, spark, medium_tables).join(
        labels, how="inner"
    )
    assert (scores.predicted == scores.quality)[scores.held_out].groupby(
        scores.quality
    ).mean().min() >= 0.95


def test_page_texts_extracts_article_content(spark, small_tables):
    pages = table("pages", small_tables, "page_id").html
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (
        list(report(queries.page_texts, spark, small_tables, "page_id").text)
        == expected
    )


def test_source_mix_is_within_tolerance_of_targets(spark, medium_tables):
    by_source = report(queries.source_mix, spark, medium_tables).groupby("source")
    assert list(by_source.taken.sum()) == pytest.approx(
        list(by_source.target.first()), rel=0.05
    )


def test_each_pipeline_stage_transforms_its_input(spark, small_tables):
    dfs = [read_table(spark, small_tables, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], small_tables)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, filtered, cleaned, deduplicated, mixed = (
        sorted(df.select("doc_id", "text").collect()) for df in dfs[:-1]
    )

    labels = table("labels", small_tables, "doc_id").quality
    assert (
        set(filtered) < set(raw)
        and set(labels[labels == 1].index) == set(labels.index) & dict(filtered).keys()
    )
    assert (
        cleaned == [row[:2] for row in test_line_dedup.expected(filtered)] != filtered
    )
    root_ids = {root_id for _, _, root_id in test_jaccard.expected(cleaned)}
    assert deduplicated == [row for row in cleaned if row.doc_id in root_ids] != cleaned
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    token_counts = Counter(
        doc_id
        for doc_id, text in mixed
        for _ in [*test_packing.reference_token_ids(text), 2]
    )
    assert dict(dfs[-1].groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_tables, name, stage
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
        (50, generate_text(2, 60)),
        (50, generate_text(2, 60)),
        (None, generate_text(3, 60)),
    ]
    colliding_cols = (
        "score",
        "quality",
        "n_lines",
        "digest",
        "component_id",
        "size",
        "copies",
        "length",
        "given",
    )
    docs = documents(spark, rows, *colliding_cols).selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, small_tables)
    if name == "best_fit_packing":
        assert result.where("piece = 0").count() == len(rows)
    else:
        output_rows = result.select("doc_id", "text", *colliding_cols).collect()
        assert result.dtypes == docs.dtypes and {row[2:] for row in output_rows} == {
            ("extra",) * len(colliding_cols)
        }
        dropped = Counter(rows) - Counter(row[:2] for row in output_rows)
        assert len(output_rows) == len(rows) - dropped.total()
        if name == "quality_classifier":
            assert (
                {text for _, text in rows if not words(text)}
                <= {text for _, text in dropped}
                <= set(EDGE_CASE_TEXTS)
            )
        else:
            assert dropped == (
                {(50, generate_text(2, 60)): 1} if name == "jaccard_near_dedup" else {}
            )
    assert stage(spark, docs.limit(0), small_tables).collect() == []
