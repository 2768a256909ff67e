"""Output sinks: file-based tables and topics, the Spark catalog, Kafka and databases."""
