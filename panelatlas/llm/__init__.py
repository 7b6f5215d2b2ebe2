"""Corpus preparation for language-model training: extraction, filtering,
deduplication, decontamination, mixing and search over documents, pages and
vectors. Nothing else in the library imports this subpackage."""
