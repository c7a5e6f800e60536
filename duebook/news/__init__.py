"""Sector news: collection, sentiment and trailing windows."""
