"""Training-data preparation for language models: filtering, archives, de-duplication, scoring and token files.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to the stored tables.
"""
