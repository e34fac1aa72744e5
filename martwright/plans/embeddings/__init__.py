"""Labelled embeddings: class separation metrics and minority class oversampling."""
