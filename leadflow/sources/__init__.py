"""Sources and sinks: request logs, the queue, stored tables and HTTP endpoints."""
