"""Text corpus preprocessing for language-model training.

The operators take and return DataFrames; `lotmill.llm.jobs` applies each to a directory of tables.
Nothing else in lotmill depends on this package.
"""
