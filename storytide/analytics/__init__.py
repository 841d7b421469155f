"""Reports on stories, keywords, listings, authors and data quality."""
