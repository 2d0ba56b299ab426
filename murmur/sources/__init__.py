"""Readers: Parquet tables, topic logs (batch, file stream or Kafka), CSV, JSON lines and trend files."""
