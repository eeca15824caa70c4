"""Typed readers and writers: landed tables, the fact store and the sinks."""
