"""Feature preparation, the classifiers, and saved models."""
