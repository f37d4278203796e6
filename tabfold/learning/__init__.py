"""Out-of-fold training with pluggable learners."""
