"""End-to-end training jobs, from raw tables to saved predictions."""
