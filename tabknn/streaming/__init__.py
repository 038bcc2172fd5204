"""Streaming jobs that incrementally update stored tables from streams of rows or incoming files.

Late data is always accepted, so no job uses a watermark. Unbounded state is therefore kept in stored tables rather
than in Spark's state store.
"""
