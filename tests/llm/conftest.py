"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.inputs import table


@pytest.fixture
def no_documents(spark):
    return table(spark, "doc_id long, text string", [])
