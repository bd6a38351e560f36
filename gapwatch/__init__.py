"""Spark jobs for data availability alerting in a data warehouse.

A checker logs whether each table received the previous day's data. A watch list defines which
tables to monitor and when each is expected to receive no data. This package combines the two to
produce daily results, alert emails, live status and delivery reliability reports.
"""
