"""Tabular feature engineering and out-of-fold modelling on Spark."""

__version__ = "0.1.0"
