"""Staging, dimension and fact tables, each defined as a DataFrame transformation."""
