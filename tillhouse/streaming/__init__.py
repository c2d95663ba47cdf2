"""Structured Streaming jobs. Each is restart-safe and produces results independent of micro-batch boundaries."""
