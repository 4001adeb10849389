"""Training-data preparation: operators for text corpora, crawled pages and conversations."""
