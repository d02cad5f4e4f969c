"""Snapshot analytics of a game catalog on Spark: ingestion, release models, digest and checks."""

__version__ = "0.1.0"
