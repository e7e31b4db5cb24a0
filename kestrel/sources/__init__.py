"""Readers and writers: named tables, delimited text, the ORC month table, exports, JDBC, topics."""
