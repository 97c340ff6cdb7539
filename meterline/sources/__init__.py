"""Sources and sinks: files, saved outputs, warehouses and the geocoding service."""
