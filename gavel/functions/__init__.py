"""Column expressions: time-zone readings, interval arithmetic, text and
ISO-8601 cleaning. Every function returns a ``Column`` built from built-in
Spark functions, so it stays inside whole-stage code generation."""
