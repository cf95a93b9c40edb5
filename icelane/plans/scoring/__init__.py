"""Compute the four components and the composite score, and maintain the score table."""
