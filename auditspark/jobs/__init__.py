"""Runnable jobs: each reads the raw tables under a root folder and runs one
query with its standard parameters. Every function takes ``(spark, root)``."""
