"""Readers for the message log, stored positions, broker watermarks and the report store."""
