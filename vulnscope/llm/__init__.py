"""Preparation of training text: filters, language, near copies, tokens, packing."""
