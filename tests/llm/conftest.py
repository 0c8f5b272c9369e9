"""Fixtures for the training-data operators."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import COLLIDING_SCHEMA, COLLIDING_VALUES


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds documents from texts (IDs start at 0) or ``(doc_id, text)`` pairs.

    Every document also gets the extra columns that test for name collisions.
    """

    def create_documents(rows):
        pairs = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return table(
            [(*pair, *COLLIDING_VALUES) for pair in pairs],
            f"doc_id long, text string, {COLLIDING_SCHEMA}",
        )

    return create_documents


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
