"""Nearest-neighbor analytics on Spark for tables that mix numeric and categorical columns."""

__version__ = "0.1.0"
