"""Iterative algorithms on the item similarity graph and the user-item graph."""
