"""Multi-step pipelines that load, rebuild or update a stored warehouse."""
