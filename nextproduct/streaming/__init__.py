"""Structured Streaming versions of the cleaning, scoring, training and label jobs."""
