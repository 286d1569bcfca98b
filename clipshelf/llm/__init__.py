"""Text corpus preprocessing for language-model training.

Unless documented otherwise, each operator takes a DataFrame with a bigint ``doc_id`` and a string ``text`` and
returns every input row with its output columns added. Other columns pass through unchanged, whatever their
names, except that an output column overwrites an input column of the same name. Empty input yields empty output.
"""
