"""Jobs over raw fixed-width weather records."""
