"""Models trained on DataFrames, with utilities for evaluation, tuning and explanation."""
