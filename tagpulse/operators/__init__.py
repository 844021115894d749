"""DataFrame operators: record codecs, filters, counting and ranking, dedupe and validation."""
