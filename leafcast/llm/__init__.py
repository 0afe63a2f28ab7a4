"""Text corpus preparation for language-model training: filtering, scoring, deduplication, mixing and packing."""
