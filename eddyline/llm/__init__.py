"""Training-data operations on corpora of documents, web pages and embeddings."""
