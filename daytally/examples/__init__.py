"""Examples to use as templates for custom jobs."""
