"""Sources and sinks: CSV export, landing files, raw table and the fact table."""
