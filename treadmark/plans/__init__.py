"""End-to-end jobs. Every query function takes ``(spark, root)``, where
``root`` is the folder holding the input tables, and returns a DataFrame."""
