"""Incrementally apply late-arriving sales line corrections and customer updates to stored tables."""
