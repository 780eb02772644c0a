"""Preparation of language-model training data: duplicates, quality, toxicity,
page text, URL filters, source mixing, packing, token files and chat formatting."""
