"""Fraud features, weighted risk scoring and machine learning models."""
