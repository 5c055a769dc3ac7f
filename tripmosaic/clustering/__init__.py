"""Fit, apply and evaluate clustering models on scaled features."""
