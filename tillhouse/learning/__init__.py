"""Machine learning models trained on the marts. Training and scoring are both distributed."""
