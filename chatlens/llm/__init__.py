"""Training-data operators: packing, language, toxicity, near-duplicates, secrets, mixing, search."""
