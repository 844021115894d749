"""Training-data operators: scans, deduplication, mixing, packing, search and archive conversion."""
