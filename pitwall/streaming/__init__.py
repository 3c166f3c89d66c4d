"""Lap events: encoding laps as keyed JSON messages, decoding broker records, and landing the
live feed with Structured Streaming."""
