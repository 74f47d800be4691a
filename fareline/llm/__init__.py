"""Preparing text corpora for language-model training, over tables of documents."""
