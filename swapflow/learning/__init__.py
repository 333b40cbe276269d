"""Models of traders and tokens, trained and applied with Spark MLlib."""
