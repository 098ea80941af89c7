"""Sources and sinks: source tables, staged uploads in the export's CSV dialect, and table storage."""
