"""Text-corpus operators for training data: clean, deduplicate, format, count and pack documents."""
