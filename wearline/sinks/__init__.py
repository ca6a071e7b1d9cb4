"""Output sinks: keyed tables, the feature store, dashboard files, and the audit log."""
