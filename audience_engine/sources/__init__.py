"""Inputs and outputs: snapshot tables, edge lists, day partitions, dated models and reports."""
