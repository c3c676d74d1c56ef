"""Preparing documents, embeddings and labels as training data for language models."""
