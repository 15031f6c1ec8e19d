"""Runnable roster jobs: each takes a SparkSession and the folder of raw tables."""
