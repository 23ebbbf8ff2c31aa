"""Typed table scans, the snapshot lake, catalog sinks and JDBC connectors."""
