"""Streaming jobs that update their output incrementally as sales files arrive.

Sales can arrive months late and must not be dropped, so a watermark could never evict any state. The
running totals are therefore stored in Parquet tables rather than in Spark's state store. Appends are
idempotent by batch ID, so a batch that Spark replays after a failure is counted only once.
"""
