"""Training, evaluation and scoring with MLlib."""
