from __future__ import annotations

import pytest

from scoreflow.llm.frames import distribute_library
from scoreflow.llm.links import deal_into_tiles
from tests.llm.corpora import TextGenerator


@pytest.fixture(scope="session")
def spark(spark):
    distribute_library(spark)
    return spark


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator(seed=1)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Return a helper that spies on a module's `deal_into_tiles` and records output row counts."""

    def install_spy(module) -> list[int]:
        row_counts = []

        def spy(*args):
            tiled_df = deal_into_tiles(*args)
            row_counts.append(tiled_df.count())
            return tiled_df

        monkeypatch.setattr(module, "deal_into_tiles", spy)
        return row_counts

    return install_spy
