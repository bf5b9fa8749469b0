"""Readers and writers: tables, objects, workbooks, files, sinks and topics."""
