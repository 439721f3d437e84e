"""Event storage: date partitioning, incremental history loads, compaction and compression."""
