"""General DataFrame operators that Spark lacks: spatial joins, ranking, sessions and graph algorithms."""
