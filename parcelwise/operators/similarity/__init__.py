"""Exact similarity search between tables of vectors, without pairing every row with every other.

Callers build a table with `vectors`, pick one of the `metrics`, and use `search`.
The other modules share these terms:

- A **block** is a bounded number of vectors as NumPy arrays, inside one task.
- A **zone** is the least and greatest value of each feature in a set of vectors. From it a metric derives a
  **ceiling**: a score that no vector of the set can exceed with a given query.
- A query's **floor** is the lowest score that still matters to it, such as its tenth best so far. A set whose
  ceiling is below the floor is skipped.
- A **page** is a few thousand candidates that sort together, in parts with a zone each. It is what a query is
  shuffled to.
- An **errand** is what the queries want from the pages: see `goals`.
"""
