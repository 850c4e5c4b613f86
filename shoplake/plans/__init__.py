"""Runnable jobs: ``queries`` and ``jobs`` take ``(spark, root)``; ``snapshot`` and ``generate`` hold the
monthly pipeline steps and the table generator with explicit roots and run months."""
