"""Synthetic documents and pure Python reference implementations shared by several tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabknn.runtime import create_local_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ché ñä".split()

# Inputs that are easy to mishandle: null, empty, whitespace-only, non-ASCII and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "x",
    "É é İ ß",
    "no\u00a0break\u2028here \x00 \U0001f600",
    "a" * 50_000,
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed distribution: a few are common and most are rare."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(4, 14), n_words)
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, with extra columns for testing name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    """Lowercase the ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams. A non-empty text with fewer than ``n`` words forms a single shingle."""
    tokens = words(text)
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, 1))
        if tokens
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
