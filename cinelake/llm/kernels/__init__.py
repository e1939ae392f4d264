"""NumPy and Arrow code that runs inside tasks, on one bounded block or shard at a time."""
