"""Item propagation through a DAG in which every node inherits from lower-numbered nodes.

Callers define a `rules.PropagationRule` and call `settle.pass_down`. Terminology used in this package:

- An **offer** is a candidate row `(node, item, ...)`. It is **settled** (resolved) once all candidates for that node
  and item are merged, and is then propagated to the node's children.
- A **window** is a partition of edges that fits in one task. Items are independent, so each task propagates a subset
  of the items through its own replica of a window, regardless of path length.
- A **giant** is an oversized connected component, with more edges than fit in a window.
- A **stage** is a set of windows with no edges between them, processed in parallel in a single pass.
"""
