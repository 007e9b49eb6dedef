"""Statistical and machine learning models for click and text data."""
