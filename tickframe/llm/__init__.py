"""Preparation of text and embedding collections for model training.

Each module holds one operation as functions from DataFrame to DataFrame:

* ``vector_search``   - nearest vectors through a forest of hash prefixes
* ``licenses``        - license statements found by ordered signature rules
* ``privacy``         - personal data and the terms that give it away
* ``packing``         - token sequences filled by vector best fit
* ``passages``        - repeated word passages, removed but for their first place
* ``toxicity``        - toxicity scores of deobfuscated text
* ``near_texts``      - groups of texts with similar word shingles
* ``credentials``     - leaked credentials, sifted by a random forest
* ``near_vectors``    - groups of vectors that point almost the same way
* ``mixing``          - source mixtures cut to exact word budgets
* ``divergence``      - how differently the sources of a collection use words
* ``url_rules``       - addresses allowed or blocked by indexed rules
* ``periodic_runs``   - words that repeat with a fixed period, collapsed

``text``, ``sketch``, ``storage`` and ``links`` are the helpers that they share, and
``queries`` applies each operation to the tables of a data folder.
"""
