"""Poker hand-history analytics, bulk coaching and table tracking on Apache Spark."""

__version__ = "0.1.0"
