"""Jobs that validate, clean, load and merge a delivery of raw files."""
