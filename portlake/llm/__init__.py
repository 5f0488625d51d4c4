"""Operators that turn a corpus of web text into training data for language models."""
