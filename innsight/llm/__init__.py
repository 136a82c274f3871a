"""Preparing text corpora for language-model training: quality rules, personal
data, toxicity, chat formatting, tokenization, deduplication, secret scans,
source mixing and sharding."""
