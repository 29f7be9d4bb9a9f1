"""Feature engineering: stateless row-level features and features fitted on the training set."""
