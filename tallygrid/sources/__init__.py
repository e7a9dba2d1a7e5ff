"""Data sources and sinks: input tables, text files, stored tables and CSV exports."""
