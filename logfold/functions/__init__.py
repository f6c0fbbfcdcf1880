"""Column-level codecs for log keys and payloads."""
