"""Batch jobs that read inputs, apply operators, write tables and report results."""
