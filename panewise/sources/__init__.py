"""Sources and sinks: JSON Lines files, tables and topics."""
