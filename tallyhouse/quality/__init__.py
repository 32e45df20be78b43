"""Data quality checks and profiles that report issues in the extracts and how the pipeline handled them."""
