"""Reusable DataFrame operators for building jobs.

All operators assume keys may be heavily skewed. They pre-aggregate before shuffling, keep joins eligible
for adaptive query execution (AQE) skew handling, and avoid window partitions of unbounded size.
"""
