"""Text corpus preparation for LLM training: extraction, scanning, deduplication and packing."""
