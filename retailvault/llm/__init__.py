"""Preparing text corpora for language-model training: extraction, cleaning, de-duplication, packing."""
