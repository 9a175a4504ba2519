"""Spark ML models: the next-category classifier and the linear pairwise product ranker."""
