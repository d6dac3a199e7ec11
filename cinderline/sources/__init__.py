"""Sources and sinks: input tables, CSV and JSON staging datasets, the warehouse, databases and the weather service."""
