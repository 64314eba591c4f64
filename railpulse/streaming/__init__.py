"""Structured Streaming jobs that update tables incrementally as snapshots arrive.

Snapshots can arrive days late and must still be processed, so no job sets a watermark. Jobs use
Spark's state store when the state is no larger than the result. State that would grow with the
input is kept in a date-partitioned table instead, and each batch reads only the partitions it needs.
"""
