"""Corpus fixtures for the text operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Path to a corpus of 1,000 documents, with labels, benchmark, pages and conversations tables."""
    return str(data_root / "sf0.01")
