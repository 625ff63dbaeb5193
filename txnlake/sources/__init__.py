"""Sources and sinks: stored tables, the CSV landing folder, wire-format export."""
