"""Rerunnable batch jobs. Each writes its tables to named subdirectories of one output directory."""
