"""Models trained on the social graph. Each reports evaluation metrics on a holdout set."""
