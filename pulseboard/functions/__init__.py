"""Column expressions shared by all operators: cleaning, ratios, time buckets, hashing, randomness, p-values."""
