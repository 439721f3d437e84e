"""Table-level data quality jobs: checks, stored suites, profiles and learned thresholds."""
