import pytest

from placemill.llm import rows
from tests.llm.support import get_executed_plan


@pytest.fixture(scope="session")
def corpus(crawled) -> str:
    """Return the folder containing the generated documents, pages and conversations."""
    return crawled.folder


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that operators stage during the test."""
    plans, stage = [], rows.stage
    monkeypatch.setattr(
        rows, "stage", lambda df: plans.append(get_executed_plan(df)) or stage(df)
    )
    return plans
