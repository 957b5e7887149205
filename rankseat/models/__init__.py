"""Models trained on preference lists."""
