"""Spatial analysis of district boundaries and of request locations relative to them."""
