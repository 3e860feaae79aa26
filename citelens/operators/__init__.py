"""DataFrame-to-DataFrame operators of the impact pipeline."""
