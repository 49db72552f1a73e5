"""Sources and sinks: staging readers, table writers and build storage."""
