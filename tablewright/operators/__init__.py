"""Lazy DataFrame operators, one module per modelling family."""
