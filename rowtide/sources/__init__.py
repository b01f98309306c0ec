"""Sources and sinks: message brokers, file-based feeds and database tables."""
