"""Feature engineering jobs for raw card, merchant and purchase data."""
