"""Sources and sinks: table readers, CSV ingest and export, table writers."""
