"""Analysis of expected-gap schedules and the impact of the alert rule."""
