"""Boosted regression trees on the 14-feature table (Spark ML)."""
