"""Synthetic documents and pure-Python reference implementations for the corpus operator tests."""

import re
from collections.abc import Iterable, Sequence

import numpy as np

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "root",
    "row",
    "key",
    "group",
    "version",
    "score",
    "kept",
    "ids",
    "pos",
    "col",
    "cut",
    "length",
    "shard",
    "removed",
    "stretches",
    "fingerprint",
    "matches",
    "predicted",
    "features",
    "label",
    "draw",
    "rate",
    "digest",
)


def random_words(seed: int, num_words: int, alphabet: str = "etaoinshrd") -> list[str]:
    """Generate random words. Sequences from different seeds are very unlikely to share a word n-gram."""
    rng = np.random.default_rng(seed)
    chars = "".join(rng.choice(list(alphabet), 8 * num_words))
    return [
        chars[8 * index : 8 * index + length]
        for index, length in enumerate(rng.integers(2, 9, num_words))
    ]


def random_text(seed: int, num_words: int, alphabet: str = "etaoinshrd") -> str:
    return " ".join(random_words(seed, num_words, alphabet))


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> str:
    edited = list(words)
    for index in np.random.default_rng(seed).choice(
        len(words), num_edits, replace=False
    ):
        edited[index] = f"edit{seed}x{index}"
    return " ".join(edited)


def create_documents_df(spark, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(list(rows), schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'other' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def smallest_connected(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
