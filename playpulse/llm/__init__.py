"""Preparing text corpora for language-model training: counting tokens, cleaning, labelling and deduplicating documents."""
