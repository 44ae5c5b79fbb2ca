"""Tables maintained by Structured Streaming, with exactly-once semantics and without dropping late data."""
