"""Multi-table loads driven by a configuration file or a data model."""
