"""Statistical models fitted to the monthly counts."""
