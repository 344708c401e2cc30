"""Pre-aggregate analysis: diagnostics, aggregate recommendations, estimates and models."""
