"""Data sources: the landing directory, its file formats and archived tables."""
