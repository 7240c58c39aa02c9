"""Readers and writers: typed scans, JDBC, landed text files, HTTP, table writes."""
