"""Scans and sinks: message streams, bronze, gold CSV, catalog tables and reports."""
