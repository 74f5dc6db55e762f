"""Parameterised DataFrame -> DataFrame operators."""
