"""Idempotent batch jobs that read input and write tables."""
