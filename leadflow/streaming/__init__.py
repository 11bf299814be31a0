"""Structured Streaming jobs that keep tables up to date as logs and queue records arrive.

Log rows can arrive arbitrarily late, and a watermark would drop any that exceed its threshold.
These jobs therefore keep their state in tables instead of Spark's state store: each micro-batch
reads the date partitions it touches and updates the affected rows. Results do not depend
on batch boundaries or restarts, and no state accumulates in memory.
"""
