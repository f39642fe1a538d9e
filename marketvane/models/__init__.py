"""Classifier training, validation and inference."""
