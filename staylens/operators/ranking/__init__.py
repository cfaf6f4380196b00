"""Learning to rank: the feature table, a gradient-boosted tree ranker and a neural reranker."""
