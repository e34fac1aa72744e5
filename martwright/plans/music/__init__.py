"""A music app's year in review, computed in batch for all listeners."""
