"""Data tests, freshness rules and audits of every layer."""
