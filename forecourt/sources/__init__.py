"""Sources and sinks: landed CSV exports, warehouse tables and database connections."""
