"""Batch jobs, grouped by domain. Each domain's `queries` module binds its jobs to a data directory."""
