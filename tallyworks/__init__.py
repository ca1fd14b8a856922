"""Spark jobs for orders, profiles, movie ratings, house sales, web logs and text corpora."""

__version__ = "0.2.0"
