"""Tests that the documentation covers all queries, models and deliverables."""

from pathlib import Path

import pytest

from tillhouse.plans.exports import DELIVERABLES
from tillhouse.plans.models import ALL_MODELS
from tillhouse.queries import find_queries
from tillhouse.sources.raw import RAW_SCHEMAS

EXPECTED_TOPICS = {
    "queries.md": list(find_queries()),
    "tables.md": [*RAW_SCHEMAS, *(model.name for model in ALL_MODELS), *DELIVERABLES],
}


@pytest.mark.parametrize("page", EXPECTED_TOPICS)
def test_page_mentions_all_expected_topics(page):
    text = (Path(__file__).parents[1] / "docs" / page).read_text(encoding="utf-8")
    assert [name for name in EXPECTED_TOPICS[page] if f"`{name}`" not in text] == []
