"""Data quality: declarative checks, source freshness, column profiling and cross-table audits."""
