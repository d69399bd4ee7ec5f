"""Models trained on experiments. Per-user and per-compound parameters are stored in DataFrames."""
