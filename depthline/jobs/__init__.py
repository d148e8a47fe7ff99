"""Batch jobs that combine operators with validation, reporting and persisted output."""
