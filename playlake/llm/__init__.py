"""Preparation of language-model training text: identify, clean, de-duplicate and tokenize documents."""
