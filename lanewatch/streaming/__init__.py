"""Structured Streaming jobs.

Pulls can arrive days late and no row may be dropped, so a watermark could never evict state from
Spark's state store. Each job therefore keeps its state in its output table, and each micro-batch
reads and rewrites only the affected part of that table.
"""
