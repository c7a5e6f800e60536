"""Readers for raw inputs, and the warehouse that the jobs write to."""
