"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

A document is a row with a `text` column and, where an operator requires them, `doc_id` and `source`.
Unless documented otherwise, operators treat null text as an empty string, produce a result for every
row even with duplicate or null rows or ids, and pass other columns through. Output columns overwrite
input columns of the same name. Empty input produces empty output.
"""
