"""Log-wide patterns: data quality defects, failure notes, checker runs and co-failing tables."""
