"""DataFrame-to-DataFrame steps of the recommender."""
