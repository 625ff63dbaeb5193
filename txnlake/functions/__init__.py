"""Column expressions: lenient parsers, money and status rules, clock helpers."""
