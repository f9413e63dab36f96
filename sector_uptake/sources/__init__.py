"""Data I/O: declared schemas, per-agent deliveries, reports and persisted tables."""
