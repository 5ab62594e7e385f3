"""Spark ML jobs that train on the poll history. Each saves its model and scores with the saved copy."""
