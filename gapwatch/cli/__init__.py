"""Command-line interface with one subcommand per job, plus `query` for the predefined queries."""

from gapwatch.cli.commands import main

__all__ = ["main"]
