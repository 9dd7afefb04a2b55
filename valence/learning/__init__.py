"""Feature engineering and Spark MLlib models for the signed network."""
