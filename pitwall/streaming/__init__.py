"""Streaming loads of delivered files into the stored tables."""
