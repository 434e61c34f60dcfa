"""Preparation of language-model training text: filtering, de-duplication,
decontamination, scoring, packing and web archives."""
