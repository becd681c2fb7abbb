"""Data sources: stored tables, live queues, text files, sockets and user-defined sources."""
