"""The usage report: its three standard queries, their validation, and report variants."""
