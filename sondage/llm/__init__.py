"""Preparing documents as training text for language models.

Each module holds one operator on a table of documents; ``jobs`` applies them to a data folder.
"""
