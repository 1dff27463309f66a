"""Operators that clean, screen, score and encode text for language-model training."""
