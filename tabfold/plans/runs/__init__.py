"""Jobs that score, compare, blend and patch the saved predictions of earlier runs."""
