"""Operators for preparing training text at scale: extraction, filtering, deduplication, encoding and scoring.

Each module holds one operator as functions on DataFrames or columns; ``jobs``
applies them to the stored tables. Nothing else in the library imports this
package.
"""
