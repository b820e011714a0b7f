"""Core DataFrame transformations and table maintenance jobs."""
