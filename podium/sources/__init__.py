"""Readers and writers for delivered CSV files, versioned outputs and upserted tables."""
