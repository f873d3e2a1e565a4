"""Staging and sales aggregates kept up to date over a stream of sales lines."""
