"""Raw-hit stream jobs: decoding, geolocation, event-time windows, sessions, sources and sinks."""
