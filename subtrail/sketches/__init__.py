"""Mergeable sketches for approximate queries with documented error bounds."""
