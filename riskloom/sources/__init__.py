"""Readers and writers of the system's tables, files and topics."""
