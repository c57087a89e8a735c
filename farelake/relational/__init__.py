"""General-purpose relational operations that are robust to key skew."""
