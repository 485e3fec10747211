"""Structured Streaming jobs. All jobs resume from checkpoints and never drop late-arriving data."""
