"""Structured Streaming jobs. Each processes the available data, stops, and resumes from its checkpoint on the next run.

None of them sets a watermark, because late snapshots must not be dropped. State that would grow with every
row is therefore stored in tables rather than in the executors' state store.
"""
