"""Structured Streaming form of the telemetry job."""
