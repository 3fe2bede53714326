"""Column expressions: birth-date parsing and validation, passport text, age bands."""
