"""Models trained on the earthquake table and its change log."""
