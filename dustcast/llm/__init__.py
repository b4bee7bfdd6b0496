"""Preparation of text corpora for training language models: cleaning, deduplication, mixing,
chat formatting and packing, each as a Spark job over tables of documents."""
