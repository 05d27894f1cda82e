"""DataFrame operators: dedupe, point-store merge, model tables, scoring, training, tree reports, ordered sequences."""
