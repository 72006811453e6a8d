"""Models of player behaviour, trained and applied on Spark."""
