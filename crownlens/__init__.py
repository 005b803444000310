"""crownlens: match analytics for head-to-head games where each side brings a deck.

Every operator is a function from DataFrames to a DataFrame (or Column to Column),
so jobs compose with ``df.transform`` and run on the whole table under Spark.

Sub-packages:

- ``sources``: readers and writers for raw battle logs, the card catalog, deck
  requests and outside ranking feeds.
- ``functions``: Column-level deck expressions and the rule tables they use.
- ``operators``: cleaning, features, analytics, matchups, strategy, models,
  attribution, confidence, recommendations and notes.
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: incremental and streaming upkeep of the clean battle table.
"""

__version__ = "0.1.0"
