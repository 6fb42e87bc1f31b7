"""Batch jobs that chain operators and sinks: load, validation and report batches."""
