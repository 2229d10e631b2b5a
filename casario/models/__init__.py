"""Machine learning models trained on the listing tables."""
