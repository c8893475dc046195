"""Operators that prepare text, pages, chats and embeddings as training data for language models."""
