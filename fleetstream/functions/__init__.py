"""Column expressions: JSON field coercion, rendering and validation."""
