"""Preparing documents for language-model training: identification, de-duplication, mixing, packing."""
