"""Models that are fitted to training ratings and score held-out cases, and utilities for comparing them."""
