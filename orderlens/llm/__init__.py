"""Preparing text corpora for language-model training: cleaning, matching, tokenizing and packing."""
