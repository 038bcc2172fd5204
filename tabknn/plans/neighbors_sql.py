"""DuckDB reference queries for the ``neighbors`` module, cross joining query rows ``q`` with training rows ``t``."""

from collections.abc import Sequence

from tabknn.plans.records_sql import NUMERIC_FEATURES, RECORDS_CTES, TEXT_FEATURES
from tabknn.plans.splits_sql import TRAIN_TEST_CTES

K_VALUES_TABLE = "(VALUES (5), (10), (50), (100)) ks(k)"


def norm(kind: str, numeric_cols: Sequence[str]) -> str:
    """Build the Euclidean, Manhattan or cosine distance expression over the given numeric columns."""
    differences = [f"(q.{name} - t.{name})::DOUBLE" for name in numeric_cols] or ["0"]
    if kind == "euclidean":
        return f"sqrt({' + '.join(f'{d} * {d}' for d in differences)})"
    if kind == "manhattan":
        return f"({' + '.join(f'abs({d})' for d in differences)})"
    dot_qt, dot_qq, dot_tt = (
        " + ".join(f"{a}.{name} * {b}.{name}" for name in numeric_cols)
        for a, b in ("qt", "qq", "tt")
    )
    return f"(1 - ({dot_qt}) / nullif(sqrt({dot_qq}) * sqrt({dot_tt}), 0))"


def mismatch_count_sql(categorical_cols: Sequence[str]) -> str:
    """Build an expression that counts mismatched categorical columns (Hamming distance)."""
    return f"({' + '.join(f'(q.{name} IS DISTINCT FROM t.{name})::INT' for name in categorical_cols) or '0'})"


def mixed(
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = TEXT_FEATURES,
    kind: str = "euclidean",
) -> str:
    """Build the mixed distance expression: numeric distance plus categorical mismatch ratio, weighted by column share."""
    n_features = len(numeric_cols) + len(categorical_cols)
    return f"coalesce({norm(kind, numeric_cols)}, 1) * ({len(numeric_cols)} / {n_features}) + {mismatch_count_sql(categorical_cols)} / {n_features}"


MIXED_DISTANCE_EXPR = mixed()


def pairs(
    query_table: str = "test",
    train_table: str = "train",
    dist: str = MIXED_DISTANCE_EXPR,
    allowed: str = "true",
) -> str:
    """Build a subquery with the ids, labels and distance of every pair that satisfies the ``allowed`` condition."""
    return f"""(
    SELECT q.id, q.label, t.id AS neighbor_id, t.label AS neighbor_label, {dist} AS dist
    FROM {query_table} q, {train_table} t WHERE {allowed})"""


def neighbors(pairs_sql: str, ks: Sequence[int] = (5,), margin: float = 0) -> str:
    """Build a subquery that keeps, for each k, the pairs within the query's k-th distance (``radius``) plus a margin."""
    return f"""(
    WITH scored AS MATERIALIZED {pairs_sql},
    radii AS (
        SELECT id, k, list_max(smallest[1:k]) AS radius
        FROM (SELECT id, min(dist, {max(ks)}) AS smallest FROM scored GROUP BY id), unnest({list(ks)}) ks(k))
    SELECT * FROM scored JOIN radii USING (id) WHERE dist <= radius + {margin})"""


NEAREST_NEIGHBORS = f"""
WITH {TRAIN_TEST_CTES}
SELECT id, neighbor_id, dist, (rank() OVER (PARTITION BY id ORDER BY dist))::INT AS neighbor_rank, label, neighbor_label
FROM {neighbors(pairs())}"""

KTH_DISTANCE = f"""
WITH {TRAIN_TEST_CTES}
SELECT DISTINCT id, k, least(k, (SELECT count(*) FROM train))::INT AS effective_k, radius AS kth_dist
FROM {neighbors(pairs(), (5, 10, 50, 100))}"""

RADIUS_NEIGHBORS = f"""
WITH {TRAIN_TEST_CTES}
SELECT id, count(dist) AS n_within, avg(neighbor_label) AS mean_label
FROM test LEFT JOIN (SELECT * FROM {pairs()} WHERE dist <= 0.5) USING (id) GROUP BY id"""

KNN_OUTLIERS = f"""
WITH {RECORDS_CTES}
SELECT (row_number() OVER (ORDER BY kth_dist DESC, id))::INT AS outlier_rank, id, kth_dist
FROM (
    SELECT id, list_max(min(dist, 5)) AS kth_dist
    FROM {pairs("records", "records", allowed="q.id <> t.id")} GROUP BY id)
QUALIFY outlier_rank <= 100"""

NEIGHBOR_TABLE_REFRESH = f"""
WITH {TRAIN_TEST_CTES}
SELECT n.id, neighbor_id, dist, (SELECT max(time_stamp)::HUGEINT FROM train) - t.time_stamp < 604800000 AS is_new
FROM {neighbors(pairs())} n JOIN train t ON t.id = neighbor_id"""
