"""Readers and writers: tables, archives, CSV, JSON and message topics."""
