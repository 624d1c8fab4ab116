"""Text corpus preparation for language model training: cleaning, labelling, deduplication, mixing and encoding.

Words are delimited by ASCII whitespace. Null text is treated as empty. Operators that add columns
overwrite any existing column of the same name and leave the other columns unchanged.
"""
