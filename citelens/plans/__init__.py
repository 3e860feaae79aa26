"""Jobs: plans from stored tables to results, one action each."""
