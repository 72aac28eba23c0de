"""Operators for preparing language-model training corpora, each over whole Spark tables."""
