"""Structured Streaming jobs that incrementally update warehouse tables as raw rows arrive.

No job drops late data, and none depends on arrival order, batch boundaries or restarts.
"""
