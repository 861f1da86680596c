"""Preparing text corpora for model training: de-duplication, filtering, cleaning and tokenising."""
