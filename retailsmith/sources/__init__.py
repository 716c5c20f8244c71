"""Readers and writers: stored tables, landing CSV records, the click topic and exports."""
