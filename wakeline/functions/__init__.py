"""Row-level column functions and SQL expressions that never trigger a shuffle."""
