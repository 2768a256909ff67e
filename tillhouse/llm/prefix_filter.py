"""Split a large group of overlapping sets, such as templated pages, without separating any similar pair.

Implements the prefix and positional filters of Xiao et al., "Efficient similarity joins for near duplicate detection"
(2008). The filters are applied in aggregate to the sets containing each element, so pairs are never enumerated.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.merging import aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.session import store


def group_by_rare_elements(elements: DataFrame, least: Fraction) -> DataFrame:
    """Assign a ``group`` to each ``node`` that may have a match. Sets with Jaccard similarity >= ``least`` share one.

    ``elements`` has one row per (``node``, ``element``), with the ``size`` of the node's set. Each set's elements are
    ranked by descending frequency. The overlap of two sets is at most the rank of their rarest shared element, which
    gives an upper bound (``reach``) on the size of a set matched through that element. Boilerplate elements rank
    first and produce no candidates, unless some sets are almost entirely boilerplate.
    """
    element_counts = store(
        aggregate_by_key(elements, ["element"], "count(*) AS sets").filter("sets > 1")
    )
    shared_elements = salted_join(
        elements, element_counts, ["element"], "node", counted_in="sets"
    )
    ranked = shared_elements.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY node ORDER BY sets DESC, element)) AS rank",
    )
    max_size_expr = f"rank * {least.numerator + least.denominator} DIV {least.numerator} - size AS reach"
    rare_elements = ranked.filter(
        f"rank * {least.denominator} >= size * {least.numerator}"
    )
    prefixes = store(rare_elements.selectExpr("element", "node", "size", max_size_expr))

    agg_exprs = (
        "min(size) AS least_size",
        "max(reach) AS greatest_reach",
        "min_by(node, struct(size, node)) AS anchor",
    )
    element_stats = aggregate_by_key(
        prefixes, ["element"], "count(*) AS sets", *agg_exprs
    )
    candidate_elements = store(
        element_stats.filter("sets > 1 AND least_size <= greatest_reach")
    )
    candidates = salted_join(
        prefixes, candidate_elements, ["element"], "node", counted_in="sets"
    )
    edges = candidates.filter(
        "size <= greatest_reach AND least_size <= reach"
    ).selectExpr("node AS a", "anchor AS b")
    return connected_components(edges.filter("a <> b").distinct()).withColumnRenamed(
        "component", "group"
    )
