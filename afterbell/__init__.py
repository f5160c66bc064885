"""After-close analytics for daily stock market data, built on Spark DataFrames."""

__version__ = "0.1.0"
