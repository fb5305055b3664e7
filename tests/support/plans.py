"""Helpers for inspecting a DataFrame's physical plan."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output. After an action, this shows the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its scan nodes."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
