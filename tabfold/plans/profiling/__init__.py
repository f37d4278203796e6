"""Data profiling before modelling: summary statistics, histograms, types and drift."""
