"""Jobs that find related authors, names and books."""
