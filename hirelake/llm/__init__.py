"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Null text is treated as an empty string. Words are delimited by
ASCII whitespace. Empty input produces empty output. Operators read only their documented columns, so other
columns may have any name; output columns overwrite pass-through columns of the same name.
"""
