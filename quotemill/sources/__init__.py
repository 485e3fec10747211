"""Readers and writers for the input tables, the history files and the summary documents."""
