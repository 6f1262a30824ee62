"""Spark jobs that turn daily epidemic reports into a clean, published country mart."""

__version__ = "0.1.0"
