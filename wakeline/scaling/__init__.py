"""Window functions, joins and quantiles that stay exact and parallel under data skew."""
