"""Training, persistence and scoring for the three-class direction model."""
