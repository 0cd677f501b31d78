"""Reading physical plans."""

import contextlib
import io
import re

from pyspark.sql import DataFrame

# A window without partition keys begins with its sort order or its frame.
_UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^ ,]+ (ASC|DESC))"
)


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()


def assert_scalable(rows: DataFrame) -> None:
    """No join without keys, no row-at-a-time Python, and no window that takes the whole table."""
    plan = get_query_plan(rows)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not _UNPARTITIONED_WINDOW_PATTERN.search(plan), plan
