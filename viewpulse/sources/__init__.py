"""Readers and writers: event payloads, dump files, CSV, HTML rosters, objects, tables."""
