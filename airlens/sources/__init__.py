"""Readers and writers: stored tables, landed payloads, text exports, stores."""
