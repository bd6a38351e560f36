"""Monitoring coverage of the checker and the watch list."""
