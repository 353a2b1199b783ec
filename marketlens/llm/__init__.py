"""Operators for preparing training text: decontamination, search, tokenizing, deduplication and filtering."""
