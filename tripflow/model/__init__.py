"""Models of trip demand per zone and hour: features, training, scoring, evaluation and maintenance."""
