"""Operators for preparing training text: near-duplicates, toxicity, fingerprints,
decontamination, HTML extraction, WARC archives, repeated passages, packing,
language-model scores and personal data."""
