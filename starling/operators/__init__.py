"""Generic DataFrame operators for building and checking a star schema.

They take DataFrames and column names and know nothing about any one
subject area.
"""
