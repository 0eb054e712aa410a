"""Machine learning models trained on match history and evaluated on held-out matches."""
