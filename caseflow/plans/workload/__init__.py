"""Analysis of backlog, queues and demand patterns over time."""
