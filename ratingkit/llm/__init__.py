"""Training-data preparation for language models: Spark jobs over document, label and conversation tables."""
