"""Structured Streaming jobs that incrementally update features, weights of evidence and scores as files arrive."""
