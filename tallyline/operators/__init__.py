"""Generic DataFrame operators. They take column names as parameters and do not depend on the usage event schema."""
