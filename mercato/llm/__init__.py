"""Preparation of text corpora for language-model training: duplicates,
toxicity, source mixing, fingerprints, token counts, token files, packing."""
