"""Reports on the message log and on the consumer groups that read it."""
