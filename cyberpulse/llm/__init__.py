"""Operators for preparing text corpora: extraction, deduplication, language
identification, redaction, decontamination, token accounting and packing.

Each operator is a function from DataFrame to DataFrame; ``jobs`` applies them
to the tables of a data folder."""
