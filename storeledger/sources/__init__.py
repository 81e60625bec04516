"""Sources and sinks: incoming tables, CSV landing, the web API, warehouse tables."""
