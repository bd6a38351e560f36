"""The data quality checks that populate the check log, applied to a sales warehouse."""
