"""Spoiler detection for film reviews on Apache Spark: cleaning, features, training and evaluation."""

__version__ = "0.1.0"
