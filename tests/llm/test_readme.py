"""Test that the example in the subpackage's README runs as written."""

import re
from importlib.resources import files

from tabknn.sources.tables import read_table


def test_readme_example_packs_pages_into_training_sequences(spark, small_tables):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (files("tabknn.llm") / "README.md").read_text(),
        re.DOTALL,
    )
    pages, docs, labels = (
        read_table(spark, small_tables, name)
        for name in ("pages", "documents", "labels")
    )
    namespace = {
        "pages": pages,
        "trusted": docs.join(labels.filter("quality = 1"), "doc_id"),
    }
    exec(example, namespace)

    lengths = [len(row.ids) // 4 for row in namespace["training"].collect()]
    assert max(lengths) <= 2048 and sum(lengths) > 0.9 * 2048 * len(lengths)
