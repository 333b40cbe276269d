"""Turn raw on-chain pool swaps into an enriched trade table, and analyse it, with PySpark."""

__version__ = "0.1.0"
