"""Readers and writers for warehouse tables, CSV deliveries, stage outputs, model sets and published tables."""
