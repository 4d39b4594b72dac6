"""Models trained on traffic history. Spark aggregates the readings, and models are fitted on those aggregates only."""
