"""Preparation of text for language-model training: one module for each operation, jobs in `jobs`."""
