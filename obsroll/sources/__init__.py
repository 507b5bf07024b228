"""Where observations come from and go to: tables, topic records, Kafka."""
