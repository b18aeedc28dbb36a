"""DataFrame -> DataFrame operators over whole tables of instruments, dates and snapshots."""
