"""Models trained on Spark and evaluated on holdout data."""
