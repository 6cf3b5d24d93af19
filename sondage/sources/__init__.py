"""Readers and writers: tables, landed exports, snapshots, CSV exports and versioned outputs."""
