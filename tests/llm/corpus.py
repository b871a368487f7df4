"""Synthetic text generation and simple reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random pseudo-words. Shorter words repeat more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (ID, degree, minimum ID in the connected component) for each row by comparing all pairs."""
    nodes = range(len(ids))
    neighbors = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        component = {node}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        component_id = min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        results.append((ids[node], len(neighbors[node]), component_id))
    return results
