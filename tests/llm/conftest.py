import pytest

from icelane.llm.shared import frames
from icelane.operators.skew import SKEW_THRESHOLD_SETTING
from tests.support import get_physical_plan


@pytest.fixture
def all_plans(monkeypatch):
    """Return a function that concatenates the physical plans of a result and its staged tables."""
    staged_plans = []

    class PlanRecordingTable(frames.WorkingTable):
        def __init__(self, df, *args):
            staged_plans.append(get_physical_plan(df))
            super().__init__(df, *args)

    monkeypatch.setattr(frames, "WorkingTable", PlanRecordingTable)
    return lambda result: "\n".join([*staged_plans, get_physical_plan(result)])


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the skew threshold."""
    settings({SKEW_THRESHOLD_SETTING: 8, "spark.sql.autoBroadcastJoinThreshold": -1})
