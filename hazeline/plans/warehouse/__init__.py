"""Warehouse transformations from silver tables to staging views and daily marts."""
