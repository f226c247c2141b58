"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other
columns unless documented, so extra columns may have any name. Empty input produces empty output.
Texts are never truncated, and null text is treated as an empty string.

Columns listed in ``keep`` are passed through unchanged, regardless of their names. As with
``withColumn``, an output column replaces a pass-through column of the same name.
"""
