"""Structured Streaming: score order feature rows as they arrive, with a saved model pipeline."""
