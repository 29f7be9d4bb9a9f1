"""Feature importance and per-listing Shapley values."""
