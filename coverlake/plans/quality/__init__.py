"""Data quality checks on raw inputs: constraint violations, column profiling, reconciliation and entity resolution."""
