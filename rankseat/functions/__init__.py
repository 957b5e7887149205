"""Column expressions for text fields and preference lists."""
