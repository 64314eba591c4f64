"""Models trained and evaluated on a chronological train/test split."""
