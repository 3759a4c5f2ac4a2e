"""Preparation of language-model training data: filters, text extraction,
deduplication, tokenisation and packing, as functions on DataFrames."""
