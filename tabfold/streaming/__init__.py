"""Streaming and incremental updates of features, scores and predictions."""
