"""Warehouse jobs: each wires operators to the incoming tables of a source folder."""
