"""The daily alert, its backfills and the notifier."""
