"""Jobs that turn a document corpus into training data for language models."""
