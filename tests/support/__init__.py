"""Test helpers: synthetic tables, row-by-row reference implementations of the jobs, and assertions."""
