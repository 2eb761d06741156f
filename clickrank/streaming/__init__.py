"""Structured Streaming jobs.

No job sets a watermark: rows and their duplicates can arrive days late, and late data must not be
dropped. Spark's state store therefore holds only state that does not grow with traffic (totals per
position, item or hour). State that does, such as the impressions seen so far, is stored in tables,
and each micro-batch reads only the partitions it affects.
"""
