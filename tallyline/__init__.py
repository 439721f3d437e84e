"""Usage reports and data-quality checks for product events, on Spark."""

from tallyline.operators.grouping import group_counts, group_flag, top_n_groups
from tallyline.plans.report.job import launch_report, run_report
from tallyline.quality import checks
from tallyline.quality.checks import Suite
from tallyline.quality.documents import load_suites, save_suite
from tallyline.quality.runner import validate
from tallyline.quality.verdicts import ValidationError, validate_and_announce
from tallyline.session import open_session
from tallyline.sources.tables import read_location
from tallyline.sources.workspace import release_scratch

__version__ = "0.2.0"

__all__ = [
    "Suite",
    "ValidationError",
    "checks",
    "group_counts",
    "group_flag",
    "launch_report",
    "load_suites",
    "open_session",
    "read_location",
    "release_scratch",
    "run_report",
    "save_suite",
    "top_n_groups",
    "validate",
    "validate_and_announce",
]
