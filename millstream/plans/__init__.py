"""Multi-step jobs composed from operators, sources and sinks."""
