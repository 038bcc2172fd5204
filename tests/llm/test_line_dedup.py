"""Tests for line deduplication, checked against a pure Python reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from tabknn.llm.line_dedup import LineHashStore, dedup_lines, drop_lines, hash_lines
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, ascii_lower, generate_text

COPYRIGHT_NOTICE = "All rights reserved by the publisher of these pages."


def expected(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("limits", "batches"), [("spark", 4), ("tight", 1)])
def test_keeps_duplicate_lines_only_in_document_with_highest_id(
    request, limits, batches
):
    rng = random.Random(1)
    line_pool = [
        COPYRIGHT_NOTICE,
        f" \t{COPYRIGHT_NOTICE.upper()}\r",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        *(generate_text(n, 9) for n in range(40)),
    ]
    rows = [(7 * n - 50, "\n".join(rng.choices(line_pool, k=4))) for n in range(60)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[3],
        (rows[4][0], COPYRIGHT_NOTICE),
        (None, COPYRIGHT_NOTICE),
        (None, None),
    ]
    rows.append((-99, "\n".join([COPYRIGHT_NOTICE, "short"] * 20_000)))
    docs_df = documents(
        request.getfixturevalue(limits),
        rows,
        "facts",
        "line",
        "positions",
        "n_lines",
        "a.b",
    )
    result_df = dedup_lines(docs_df, batches=batches)
    actual = result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, actual)) == Counter(expected(rows))
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_hash_store_compacts_and_persists_runs(spark, tmp_path):
    batches = [
        documents(spark, [(n, f"{COPYRIGHT_NOTICE}\n{generate_text(n, 20)}")])
        for n in range(3)
    ]
    for n in (0, 1, 1, 2, 0):
        LineHashStore(spark, str(tmp_path), fanout=2).add(
            f"day-{n}", hash_lines(batches[n])
        )
    store = LineHashStore(spark, str(tmp_path), fanout=2)
    assert [run.level for run in store.runs] == [1, 0]
    assert store.shared_keys(2).select("keeper", "n_docs").collect() == [(0, 3)]
    assert drop_lines(
        batches[2], hash_lines(batches[2]), store.shared_keys(2)
    ).first().text == generate_text(2, 20)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
