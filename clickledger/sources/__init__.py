"""Source readers and shared storage for results and intermediate data."""
