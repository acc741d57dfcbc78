"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Conventions:

* Null text is treated as empty. Text is never truncated, regardless of length.
* A null id is a valid id and sorts last.
* Operators read only the specified columns, so other columns cannot collide with their temporary
  column names. Added columns overwrite any input columns of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are stored in the session's shared directory, so losing an executor only
  requires rerunning its tasks.
"""
