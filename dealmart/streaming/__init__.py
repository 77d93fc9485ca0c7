"""Structured Streaming jobs that incrementally update tables from file sources.

The jobs accept arbitrarily late data, so they use no event-time watermark. Results do not depend
on arrival order, micro-batch boundaries or restarts.
"""
