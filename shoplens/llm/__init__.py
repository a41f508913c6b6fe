"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Each operator has its own module, and
``queries`` applies them to a directory of tables.
"""
