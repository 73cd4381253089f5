"""Column-level building blocks: text validation, reproducible draws and vector arithmetic."""
