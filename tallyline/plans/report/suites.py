"""The report's four tasks and their validation suites."""

from pyspark.sql import DataFrame

from tallyline.plans.report.questions import FIRST_WEEK_FLAG, TOP_N
from tallyline.quality import checks
from tallyline.quality.checks import Suite
from tallyline.sources.schemas import EVENT_SCHEMA

# Task names, also used as the file names of saved suites.
INPUT_TASK = "task_a_init_dataframe"
TOP_LOCATIONS_TASK = "task_b_find_top_n_locations"
FIRST_WEEK_TASK = "task_c_find_timesheets_active_first_week"
LOCATION_DEVICE_TASK = "task_d_find_events_grouped_by_location_device"
RESULT_TASKS = (TOP_LOCATIONS_TASK, FIRST_WEEK_TASK, LOCATION_DEVICE_TASK)
TASKS = (INPUT_TASK, *RESULT_TASKS)


def apply_column_case(df: DataFrame, upper_case: bool) -> DataFrame:
    """Convert column names to the case that ``build_report_suites`` expects."""
    return df.toDF(*map(str.upper if upper_case else str.lower, df.columns))


def build_report_suites(n: int = TOP_N, upper_case: bool = False) -> dict[str, Suite]:
    """Build each task's validation suite for a report of ``n`` top locations, with lower- or upper-case columns."""
    checks_by_task = {
        INPUT_TASK: [
            checks.of_type(column, dtype)
            for column, dtype in checks.get_type_names(EVENT_SCHEMA).items()
        ],
        TOP_LOCATIONS_TASK: [
            *map(checks.column_exists, ("location_id", "total_count")),
            checks.of_type("total_count", "LongType"),
            checks.row_count_equals(n),
            checks.unique("location_id"),
            checks.not_null("location_id"),
            checks.decreasing("total_count"),
        ],
        FIRST_WEEK_TASK: [
            *map(checks.column_exists, ("company_id", FIRST_WEEK_FLAG)),
            checks.unique("company_id"),
            checks.of_type(FIRST_WEEK_FLAG, "BooleanType"),
        ],
        LOCATION_DEVICE_TASK: [
            *map(checks.column_exists, ("location_id", "device_os", "total_events")),
            checks.compound_unique("location_id", "device_os"),
            checks.of_type("total_events", "LongType"),
            checks.between("total_events", min_value=0, strict_min=True),
        ],
    }
    convert_case = str.upper if upper_case else str.lower
    return {
        task: Suite(task, task_checks).with_columns_renamed(convert_case)
        for task, task_checks in checks_by_task.items()
    }
