"""Operators that turn raw documents into training data for language models.

Each module defines one DataFrame operator, and ``queries`` applies them to a folder of tables.
Nothing else in the library depends on this package.

Operators that return documents preserve every input row and column and add their own columns,
replacing any input column of the same name. Operators that return a report pass through only the
document id. All other input columns have no effect, regardless of their names.
"""
