"""Inputs: the landing area (as files or as listing tables), order lines and trips."""
