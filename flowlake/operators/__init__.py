"""DataFrame -> DataFrame operators: cleaning, reports, profiles, joins, sketches, graphs, models."""
