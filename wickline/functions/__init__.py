"""Column expressions: cell values, dates, CSV text, label lists and chart text."""
