"""Preprocessing for model training: splits, encodings, scaling and noise."""
