"""Structured Streaming jobs that maintain result tables with exactly-once semantics, without dropping late rows."""
