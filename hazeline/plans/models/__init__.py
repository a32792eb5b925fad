"""Statistical models fitted to the marts and the hourly readings."""
