"""Economic indicators: parsing, refreshing and point-in-time lookups."""
