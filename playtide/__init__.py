"""Batch and streaming analytics for a video-game store, built on Spark DataFrames."""

__version__ = "0.1.0"
