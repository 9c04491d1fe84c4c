"""Typed readers for the rating and profile exports."""
