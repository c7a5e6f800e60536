"""Reporting view and dashboard metrics."""
