"""Column expressions for timestamps, statuses, schedules, CSV fields, JSON documents and emails."""
