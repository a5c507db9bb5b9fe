"""Training-data jobs over document, embedding and conversation tables."""
