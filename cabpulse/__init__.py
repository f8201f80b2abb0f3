"""Taxi traffic monitoring on Spark: trip counts, weekday baselines and anomaly alerts."""

__version__ = "0.2.0"
