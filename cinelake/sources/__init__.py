"""Data sources and sinks: CSV, lakes, table stores, databases and topics."""
