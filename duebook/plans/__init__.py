"""Job orchestration: derived portfolio views, run modes and restarts."""
