"""Point-in-time hotel features for training without data leakage."""
