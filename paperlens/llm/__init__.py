"""Preparation of language-model training text: de-duplication, filtering,
decontamination, extraction and tokenization of large document tables."""
