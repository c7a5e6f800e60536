"""Companies and their receivables: cleaning, validation, loading and upserts."""
