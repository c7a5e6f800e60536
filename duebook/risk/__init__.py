"""Default risk: features, models, explanations and evaluation."""
