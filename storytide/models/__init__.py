"""Models trained on the silver tables."""
