"""Readers for the stored tables and for message streams (Kafka or a folder standing in for a topic)."""
