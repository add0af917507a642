"""End-to-end batch jobs that read input, apply operators or models, and write the results."""
