"""DataFrame-to-DataFrame operators: cleaning, star schema, views, checks, analyses and generators.

Nothing here runs an action except where a size check decides the plan
(``views.pareto``, ``views.sku_curve``) or a step must cut lineage
(``numbering``, which checkpoints to the shared checkpoint folder).
"""
