"""Column expressions: text checks, null-safe arithmetic, per-ticker windows and indicators."""
