"""Column expressions used by the staging models and the forecast mart."""
