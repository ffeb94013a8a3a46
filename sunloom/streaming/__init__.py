"""Structured Streaming jobs that incrementally update tables as data arrives.

Readings can arrive days late and must not be lost. A watermark would drop them, and without one the
operator state would grow unbounded. Each micro-batch is therefore merged into tables partitioned by
day, where old partitions need no processing until a late row affects them.
"""
