"""DataFrame operators: the log path, metrics, lateness, stores, alerts and health checks."""
