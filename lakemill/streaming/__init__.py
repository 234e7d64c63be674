"""Structured Streaming jobs: topic or file-drop sources, restartable sinks, windowed state."""
