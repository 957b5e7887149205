"""Shared test utilities: synthetic data, sequential reference implementations and assertions."""
