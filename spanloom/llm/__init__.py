"""Corpus preprocessing for language model training: extraction, filtering, scanning, tokenization and packing.

Per-document operators add columns to their input without a shuffle. They preserve every row, including duplicates,
ignore unrelated columns, and overwrite any existing column with the same name as an output column.
"""
