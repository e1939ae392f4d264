"""Structured Streaming jobs. All jobs resume after a restart and never drop late-arriving rows."""
