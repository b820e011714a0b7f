"""Models trained on historical rides. Training aggregates the rides to counts before fitting."""
