"""Scans and sinks: snapshot files, captured responses, the signal table."""
