"""Statistical models fitted on the stored tables."""
