"""Declarative data-quality suites, stored as JSON and evaluated as Spark aggregations."""
