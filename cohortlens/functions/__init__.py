"""Column helpers and small reusable plan pieces."""
