"""Readers: topics (files or Kafka, batch or stream), table extracts, inline rows, JDBC."""
