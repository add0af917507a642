"""Training, comparison and inference for the monthly sales models."""
