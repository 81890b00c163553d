"""Storage I/O: input tables, log deliveries, sinks and scratch storage."""
