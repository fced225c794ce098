"""Column expressions for the reporting calendar, code lists, monetary amounts and text."""
