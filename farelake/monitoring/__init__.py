"""Read-only operational reports for the data lake."""
