"""Sources and sinks: strict table scans, literal relations, dumps, snapshots."""
