"""Operators that prepare text for language-model training: deduplication, extraction,
filtering, decontamination, mixing and token counts."""
