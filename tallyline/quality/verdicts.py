"""Validation reporting: summarize check outcomes, print results and optionally fail the job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyline.quality.checks import Suite
from tallyline.quality.runner import validate
from tallyline.sources.workspace import checkpoint

# Messages from ``Suite.explain``, keyed by (task, seq).
Details = Mapping[tuple[str, int], str] | None


class ValidationError(Exception):
    """Raised when checks fail and the caller has opted in. ``failures`` holds their outcome rows."""

    def __init__(self, failures: Sequence[Row], details: Details = None):
        super().__init__(
            "; ".join(
                f"{failure.task}: {format_failure(failure, details=details)}"
                for failure in failures
            )
        )
        self.failures = list(failures)


def format_failure(
    outcome: Row, by: Sequence[str] = (), details: Details = None
) -> str:
    """Format a row from ``failed_checks`` as a single-line message."""
    counts = f"{outcome.unexpected_count} unexpected, {outcome.element_count} looked at"
    reason = "; ".join(
        filter(None, [details and details.get((outcome.task, outcome.seq)), counts])
    )
    message = (
        f"check {outcome.seq}, {outcome.expectation_type}({outcome.target}): {reason}"
    )
    if not by:
        return message
    first_slice = ", ".join(f"{column} {outcome[column]}" for column in by)
    return f"{message} for {first_slice}; failing slices: {outcome.failing_slices}"


def print_task_result(
    task: str, failures: Sequence[Row], by: Sequence[str] = (), details: Details = None
) -> None:
    """Print a task's pass/fail status and any failed checks."""
    heading = f"{task}: {len(failures)} failed" if failures else f"{task}: passed"
    print(
        "\n  ".join(
            [heading, *[format_failure(failure, by, details) for failure in failures]]
        )
    )


def failed_checks(outcomes: DataFrame, by: Sequence[str] = ()) -> list[Row]:
    """Collect one outcome row per failed check, sorted by task and position in the suite.

    If a check fails in multiple ``by`` slices, only the first slice and the slice count
    (``failing_slices``) are collected to the driver.
    """
    failed_df = outcomes.filter(~F.col("success"))
    if by:
        first_failure = F.min_by(F.struct(*outcomes.columns), F.struct(*by)).alias(
            "first"
        )
        per_check_df = failed_df.groupBy("task", "seq").agg(
            first_failure, F.count("*").alias("failing_slices")
        )
        failed_df = per_check_df.select("first.*", "failing_slices")
    return sorted(failed_df.collect(), key=lambda failure: (failure.task, failure.seq))


def report_outcomes(
    outcomes: DataFrame,
    tasks: Iterable[str],
    by: Sequence[str] = (),
    raise_on_failure: bool = False,
    details: Details = None,
) -> list[Row]:
    """Print each task's status and failures, and return the rows from ``failed_checks``."""
    failures = failed_checks(outcomes, by)
    for task in tasks:
        print_task_result(
            task, [failure for failure in failures if failure.task == task], by, details
        )
    if failures and raise_on_failure:
        raise ValidationError(failures, details)
    return failures


def validate_and_announce(
    df: DataFrame, suite: Suite, ordered: bool = False, raise_on_failure: bool = False
) -> DataFrame:
    """Evaluate a suite eagerly, print its result and return the outcomes, checkpointed to avoid recomputation."""
    outcomes = checkpoint(validate(df, suite, ordered=ordered))
    report_outcomes(
        outcomes,
        [suite.task],
        raise_on_failure=raise_on_failure,
        details=suite.explain(df.schema, ordered),
    )
    return outcomes


def summarize(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate outcomes to one row per slice and task. Requires outcomes computed with ``with_row_count``."""
    return outcomes.groupBy(*by, "task", "row_count").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~F.col("success")).cast("int").alias("failed_checks"),
        F.bool_and("success").alias("passed"),
    )
