"""Column expressions: parsing, formatting, vector maths and JSON answer checks."""
