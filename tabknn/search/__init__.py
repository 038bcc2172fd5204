"""Distributed neighbor search: metrics, the cell index, and the searches built on them."""
