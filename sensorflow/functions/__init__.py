"""Column expressions: the point schema, message parsing and encoding, line protocol, time helpers."""
