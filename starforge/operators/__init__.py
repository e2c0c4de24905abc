"""General DataFrame operators: ordered ids, first-seen values, median fills, dedup."""
