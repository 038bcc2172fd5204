"""DuckDB reference queries for the ``other_tables`` module."""

from tabknn.plans.neighbors_sql import neighbors, pairs, mismatch_count_sql
from tabknn.plans.predictions_sql import majority_vote_sql

_PART_DISTANCE = f"abs(q.p_size - t.p_size) / 4 + {mismatch_count_sql(('p_name', 'p_brand', 'p_type'))} / 4"

KNN_REGRESS_ANY_TABLE = f"""
WITH parts AS (
    SELECT p_partkey AS id, p_retailprice AS label, coalesce(p_name, '') AS p_name, coalesce(p_brand, '') AS p_brand,
        coalesce(p_type, '') AS p_type, coalesce(p_size, 0)::DOUBLE AS p_size
    FROM part)
SELECT id AS p_partkey, max(dist) AS kth_dist, count(dist) AS n_neighbors, avg(neighbor_label) AS prediction
FROM parts
LEFT JOIN {neighbors(pairs("parts", "parts", _PART_DISTANCE, "q.id <> t.id AND isfinite(t.label)"))} USING (id)
GROUP BY id"""

_VECTORS_CTE = """vectors AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""

_CANDIDATE_CONDITION = "q.id <> t.id AND len(q.v) = len(t.v)"


def _total(term: str, left: str = "q.v", right: str = "t.v") -> str:
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: {term}))"


def _top_five_neighbors_sql(table: str, dist_expr: str) -> str:
    return f"""
    WITH {_VECTORS_CTE}
    SELECT id AS vec_id, (row_number() OVER (PARTITION BY id ORDER BY dist, neighbor_id))::INT AS neighbor_rank,
        neighbor_id, dist
    FROM {pairs(table, table, dist_expr, _CANDIDATE_CONDITION)} QUALIFY neighbor_rank <= 5"""


VECTOR_NEIGHBORS_COSINE = _top_five_neighbors_sql(
    f"(FROM (SELECT *, sqrt({_total('p[1] * p[2]', 'v', 'v')}) AS norm FROM vectors) WHERE norm > 0)",
    f"1 - {_total('p[1] * p[2]')} / (q.norm * t.norm)",
)

VECTOR_NEIGHBORS_MANHATTAN = _top_five_neighbors_sql(
    "vectors", _total("abs(p[1] - p[2])")
)

_EUCLIDEAN_PAIRS = pairs(
    "vectors",
    "vectors",
    f"sqrt({_total('(p[1] - p[2]) * (p[1] - p[2])')})",
    f"{_CANDIDATE_CONDITION} AND t.label IS NOT NULL",
)

VECTOR_KNN_CLASSIFY = f"""
WITH {_VECTORS_CTE}
SELECT id AS vec_id, label, prediction, n_votes, n_neighbors
FROM {majority_vote_sql(neighbors(_EUCLIDEAN_PAIRS, [10]), "neighbor_label")}"""
