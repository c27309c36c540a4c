"""Model training and selection on DataFrames."""
