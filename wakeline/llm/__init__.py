"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* Invalid UTF-8 bytes are treated as the Unicode replacement character.
* Duplicate rows are preserved except by deduplication operators. Empty input gives empty output.
* Other columns pass through. An output column overwrites any input column with the same name.
"""
