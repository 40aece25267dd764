"""Training-data operators: de-duplication, similarity search, packing, tokenising, scoring and sanitising."""
