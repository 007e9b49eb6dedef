"""Shared fixtures for the training-data operator tests."""

import pytest

from clickdex.llm.tables import load_multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_multilingual_vocabulary()
