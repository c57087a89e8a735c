"""Core pipeline logic as DataFrame transformations, with no table reads or writes."""
