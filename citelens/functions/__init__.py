"""Column-level helpers: text parsing, JSON variants and HTML extraction."""
