"""Analytics for a marketplace shop's raw exports, on Spark."""
