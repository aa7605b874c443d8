"""Exact similarity joins that each exploit one property of their inputs, so shuffle volume grows only with input size.

They use the vector tables, metrics and terminology of `operators.similarity`.

- `prefixes`: nearest neighbours of mostly categorical vectors, using an inverted index on the rarest categories.
- `cells`: most correlated high-dimensional numeric vectors, using a k-d tree whose top levels partition the table.
- `pivots`: top matches concentrated in a few outliers, such as farthest neighbours, without shuffling either table.
- `group_matches`: which of many candidate groups contain a match, as one bitmap per query.
- `grouping`: groups with no conflicting pair of vectors, such that no two groups could be merged.
- `tally`: counts of correlations below a threshold, using bounds between whole groups.
"""
