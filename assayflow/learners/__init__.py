"""Learners: histogram trees (boosted and forest) and a neural regressor, fitted as Spark jobs."""
