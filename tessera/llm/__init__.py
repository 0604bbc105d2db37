"""Operators for preparing language-model training data: quality, toxicity, duplicates, secrets,
personal data, page text, tokens, nearest neighbours and source mixing."""
