"""Column expressions: number and time parsing, JSON encoding and decoding."""
