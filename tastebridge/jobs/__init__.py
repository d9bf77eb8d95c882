"""Batch jobs that read files or write tables at caller-supplied paths. All jobs are safe to rerun."""
