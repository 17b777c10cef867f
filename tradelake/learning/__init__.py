"""Model training and scoring with Spark MLlib."""
