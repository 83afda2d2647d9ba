"""Cleaning, alignment, audit and analytics operators (DataFrame -> DataFrame)."""
