"""Jobs that write layers: raw load, clean load, gold publish, full refresh, incremental loads."""
