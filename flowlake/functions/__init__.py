"""Column expressions: text parsing, rounding, time buckets, IPv4, joins."""
