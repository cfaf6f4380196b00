"""Ranker and classifier evaluation: offline metrics, interleaving, A/B tests and position bias."""
