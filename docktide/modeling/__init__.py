"""Feature engineering, training, validation and scoring for the hourly net-flow model, built on MLlib."""
