"""Speaker features and the MLlib classifier."""
