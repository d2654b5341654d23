"""Staging models, the forecast mart, reports and build runs."""
