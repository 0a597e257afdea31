"""Encoding, splitting, fitting, scoring and evaluating regression models."""
