"""Data quality checks for the built tables, and profiles and audits of the source exports."""
