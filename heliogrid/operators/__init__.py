"""Distributed operators Spark lacks: spatial joins, nearest search, graph components."""
