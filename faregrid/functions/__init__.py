"""Column expressions shared by the layers: exact measures, calendar parts, labels and rules."""
