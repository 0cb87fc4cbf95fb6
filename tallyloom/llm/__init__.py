"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a string column ``text`` and, where required, an integer
``doc_id``, a ``lang`` or a ``source``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row is a separate document, even if its id is null or duplicated;
* other columns pass through, but are overwritten if they share a name with an output column;
* empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""
