"""Batch jobs that persist state in an output directory and are safe to rerun after an interruption."""
