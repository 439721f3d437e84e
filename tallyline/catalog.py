"""Registry of all jobs that take ``(spark, data_dir)``, keyed by CLI job name."""

from tallyline.plans.audits import (
    drift,
    foreign_keys,
    profiles,
    stored_suites,
    table_checks,
    volumes,
)
from tallyline.plans.insights import (
    adoption,
    conversion,
    linked,
    locations,
    segments,
    sessions,
)
from tallyline.plans.intake import cleaning, deliveries, export, monitoring, upserts
from tallyline.plans.report import (
    gated,
    job,
    nightly,
    questions,
    requests,
    summary,
    validation,
    variations,
)
from tallyline.plans.storage import erasure, history, layout
from tallyline.streaming import aggregates, daily_top, ingest

JOBS = {
    job_fn.__name__: job_fn
    for job_fn in (
        gated.gated_report_job,
        job.usage_report_job,
        job.validated_report_job,
        nightly.nightly_report_job,
        questions.load_usage_events,
        questions.top_locations,
        questions.timesheets_active_first_week,
        questions.events_by_location_device,
        questions.sql_over_events_view,
        requests.answer_top_location_requests,
        summary.daily_usage_summary,
        summary.report_from_daily_summary,
        validation.validate_input_schema,
        validation.validate_top_locations,
        validation.validate_first_week_flags,
        validation.validate_location_device_counts,
        validation.revalidate_new_data,
        validation.validate_files_with_saved_suites,
        variations.top_values_per_column,
        variations.area_first_week_flags,
        variations.frequent_action_counts,
        variations.report_on_order_tables,
        profiles.profile_event_columns,
        profiles.suggest_check_suite,
        profiles.approx_unique_check,
        profiles.spelling_variants,
        profiles.location_company_conflicts,
        foreign_keys.check_foreign_keys,
        drift.check_feed_against_history,
        drift.feed_value_drift,
        stored_suites.load_stored_suites,
        stored_suites.run_stored_suites,
        stored_suites.report_suite_failures,
        stored_suites.explain_failed_checks,
        table_checks.check_export_schema,
        table_checks.check_not_null,
        table_checks.check_between,
        table_checks.check_unique,
        table_checks.check_compound_unique,
        table_checks.check_decreasing,
        table_checks.top_offending_values,
        table_checks.daily_check_results,
        volumes.learn_volume_bounds,
        volumes.approx_location_count_quantiles,
        cleaning.quarantine_bad_events,
        cleaning.deduplicate_events,
        deliveries.publish_valid_deliveries,
        deliveries.check_row_counts,
        deliveries.resent_deliveries,
        monitoring.feed_arrival_metrics,
        monitoring.collector_silences,
        export.conform_export,
        upserts.upsert_location_device_counts,
        upserts.upsert_first_week_flags,
        history.write_events_by_date,
        history.month_report_from_partitions,
        history.merge_feed_into_history,
        erasure.purge_erased_companies,
        layout.compare_partition_keys,
        layout.recompress_events,
        adoption.timesheets_active_after_signup,
        adoption.monthly_first_week_adoption,
        adoption.first_week_local_time,
        adoption.signup_cohort_retention,
        adoption.approx_monthly_active_users,
        conversion.predict_conversion,
        linked.linked_locations,
        sessions.user_sessions,
        locations.top_locations_per_company,
        locations.monthly_top_locations,
        locations.top_locations_device_mix,
        locations.top_locations_after_cleaning,
        locations.approx_top_locations,
        segments.cluster_locations_by_device,
        aggregates.stream_location_device_counts,
        aggregates.stream_first_week_flags,
        aggregates.stream_hourly_checks,
        daily_top.stream_daily_top_locations,
        ingest.stream_validated_ingest,
    )
}
