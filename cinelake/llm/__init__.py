"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies the
operators to a folder of corpus tables. Nothing else in the library imports this
package.
"""
