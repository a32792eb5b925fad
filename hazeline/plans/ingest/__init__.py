"""Ingestion of API responses and archive deliveries through bronze into silver."""
