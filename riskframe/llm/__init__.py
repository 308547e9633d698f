"""Jobs that prepare text, embeddings and web pages as training data for language models."""
