"""Operators that turn web pages and documents into training data for language models.

Each module contains one DataFrame-to-DataFrame operator or a supporting helper. Operators that add
columns overwrite input columns with the same names and pass all others through. See
:mod:`platetrace.llm.queries` for prebuilt jobs that run on a folder of tables.
"""

from platetrace.scale.parallelism import register_modules_by_value

register_modules_by_value(__name__)
