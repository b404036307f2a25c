"""Models for explaining and predicting ratings and popularity, and for clustering careers."""
