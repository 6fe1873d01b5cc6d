"""File I/O for raw feeds, downloaded reports, weather responses and warehouse tables."""
