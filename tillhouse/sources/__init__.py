"""Read raw tables and CSV exports, and write tables atomically."""
