"""Column expressions: envelope decoding, typed extraction rules and time handling."""
