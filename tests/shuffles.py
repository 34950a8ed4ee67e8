"""Test helper for counting the rows that a job shuffles."""

from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from tilltune.sources.scratch import materialize


def record_shuffles(monkeypatch: pytest.MonkeyPatch, *modules: ModuleType) -> list[int]:
    """Patch `materialize` in the given modules and return a list that collects the row count of each shuffle."""
    row_counts = []

    def count_and_materialize(df: DataFrame) -> DataFrame:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        stack = [execution.executedPlan()]
        while stack:
            node = stack.pop()
            name = node.nodeName()
            if name == "AdaptiveSparkPlan":
                stack.append(node.executedPlan())
            elif name.endswith("QueryStage"):
                stack.append(node.plan())
            elif name == "Exchange":
                row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
            stack += [node.children().apply(i) for i in range(node.children().size())]
        return materialize(df)

    for module in modules:
        monkeypatch.setattr(module, "materialize", count_and_materialize)
    return row_counts
