"""Operators that turn raw documents and web pages into training data.

Nothing else in the library imports this subpackage.
"""
