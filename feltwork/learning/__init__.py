"""Models trained on Spark from the action log or from labelled frames."""
