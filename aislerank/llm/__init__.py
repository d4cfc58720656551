"""Text preprocessing for language-model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame with `doc_id` and `text` (or `url` and `html` for pages). Unless their
docstring says otherwise they return every input row with result columns added. A result column
replaces an input column of the same name, and all other columns pass through.
"""
