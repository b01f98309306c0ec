"""DataFrame operators over change records, decoded changes and landed rows."""
