"""Operators that turn a crawl of documents into training data for language models.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
