"""Test that the README's library example runs as written."""

import re
from pathlib import Path


def test_readme_example_predicts_home_prices(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    homes = spark.range(2000).selectExpr(
        "id AS home_id",
        "30 + id % 97 AS area",
        "int(id % 5) AS rooms",
        "string(id % 3) AS district",
    )
    namespace = {
        "homes": homes.selectExpr("*", "cast(area * 10 AS decimal(9, 2)) AS price")
    }
    exec(example, namespace)

    errors = (
        namespace["predictions"]
        .selectExpr("k", "abs(price - prediction) AS error")
        .toPandas()
        .groupby("k")
        .error
    )
    assert errors.count().to_dict() == {5: 400, 50: 400}
    assert errors.mean().max() < 25
