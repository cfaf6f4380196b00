"""Two-tower retrieval: structured requests, training pairs, both towers and the offline pipeline."""
