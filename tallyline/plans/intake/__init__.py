"""Data ingestion: delivery validation, row cleaning and updates to stored results."""
