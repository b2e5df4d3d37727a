"""Sources and sinks: declared schemas, table readers, topic readers and writers."""
