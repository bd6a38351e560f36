"""Outages, alerts and incidents over time."""
