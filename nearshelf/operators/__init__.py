"""Recommender pipeline stages, each implemented as a DataFrame transformation."""
