"""Reusable DataFrame operators: contract discovery, sized joins, running means,
period filters and distinct-count estimates."""
