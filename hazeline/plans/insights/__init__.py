"""Dashboard queries on when, where and why air quality is poor."""
