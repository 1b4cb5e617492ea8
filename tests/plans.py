"""Helpers for inspecting physical plans."""

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once an action has run on ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Return the first scan's output row count for the last action. AQE must be disabled."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def metric_values(df: DataFrame, metric_name: str) -> list[int]:
    """Return a metric's per-operator values for the last action. AQE must be disabled."""
    values = []
    operators = [df._jdf.queryExecution().executedPlan()]
    while operators:
        operator = operators.pop()
        children = operator.children()
        operators += [children.apply(index) for index in range(children.size())]
        if operator.metrics().contains(metric_name):
            values.append(operator.metrics().apply(metric_name).value())
    return values
