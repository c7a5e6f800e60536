"""Payer behaviour: profiles, segments and anomalies."""
