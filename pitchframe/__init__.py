"""Football analytics on Spark: standings, player market, match features, odds and models."""

__version__ = "0.1.0"
