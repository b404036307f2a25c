"""Graph analytics on the catalogue: people linked by shared titles, and episodes linked to parents.

Person-to-person pairs are never generated. The algorithms traverse the bipartite person-title graph,
so cost is linear in cast size. Lineage is truncated using the shared checkpoint directory.
"""
