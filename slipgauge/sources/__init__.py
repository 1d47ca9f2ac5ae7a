"""Readers and writers for input tables, CSV deliveries, CSV directories and warehouse tables."""
