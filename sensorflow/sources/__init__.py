"""Readers and writers: named tables, the point topic (Kafka or files), CSV uploads."""
