"""Preparing documents, web pages and conversations as training data for language models."""
