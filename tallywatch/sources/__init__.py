"""Data sources and sinks: tables, text files, databases and exports."""
