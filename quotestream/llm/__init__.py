"""Preparing text, vectors and web pages for training language models.

Every module holds one operator and the job that applies it to a folder of tables:

* ``near_dedup``: groups of nearly equal documents (SetSketch registers, banding, exact check)
* ``url_filter``: allow and block rules for URLs, then a weighted vocabulary
* ``passages``: fuzzy passages shared between documents (collinear chaining)
* ``token_files``: token ids in compact binary blocks, written and read back
* ``vector_search``: exact nearest neighbours by a block matrix join
* ``token_counts``: the token count of every prefix of a text
* ``language_id``: character language models with calibrated rejection
* ``mixing``: mixing sources to target weights by fair queueing
* ``decontamination``: benchmark passages found by winnowing
* ``warc``: web archives with segmented records, written and reassembled
* ``bpe_texts``: encoding and decoding whole texts, long unbroken runs in parallel parts
* ``hard_negatives``: rows of other labels in a range of scores, found through a hyperplane tree
* ``infilling``: fill-in-the-middle examples cut by one repeated capture

``words``, ``pieces``, ``graph`` and ``storage`` are shared helpers.
"""
