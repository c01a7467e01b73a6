"""Synthetic test corpora and reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or".split(),
    "bb": "sch ei ung ch pf tz au ie ge be ver keit ü ö ß".split(),
    "cc": "ка ло ми ну пре ста во ры же до ти ся по на ве".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key size row rows n turn draw score weight copies rate shard slot mentions x".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)

    def words(self, count: int, language: str = "aa") -> list[str]:
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count: int, language: str = "aa") -> str:
        return " ".join(self.words(count, language))

    def edited(self, text: str, n_edits: int) -> str:
        """Return `text` after `n_edits` random word insertions, deletions or substitutions."""
        words = text.split()
        for _ in range(n_edits):
            index, (n_removed, n_added) = self.randrange(len(words) + 1), self.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            words[index : index + n_removed] = self.words(n_added)
        return " ".join(words)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def reference_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degree = Counter(node for edge in edges for node in edge)
    return {node: (degree[node], component_ids[node]) for node in component_ids}
