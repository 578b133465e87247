"""Spark jobs that build, check and analyse the history of a multi-chain lending protocol."""

__version__ = "0.1.0"
