"""Whole jobs over a folder of tables; each is a function of ``(spark, folder)`` returning a DataFrame."""
