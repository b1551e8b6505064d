"""Machine learning models trained on the tables, and text models for drafting emails."""
