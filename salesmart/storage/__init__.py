"""Storage for warehouse tables, catalog metadata, CSV exports and shared scratch data."""
