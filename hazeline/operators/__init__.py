"""Skew-tolerant DataFrame operators that are independent of the air quality domain."""
