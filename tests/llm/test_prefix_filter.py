import random
from fractions import Fraction
from itertools import combinations

from tillhouse.llm.prefix_filter import group_by_rare_elements

JACCARD_THRESHOLD = Fraction(3, 4)


def compute_groups(spark, sets: list[set]) -> dict:
    rows = [
        (node, len(elements), element)
        for node, elements in enumerate(sets)
        for element in elements
    ]
    elements_df = spark.createDataFrame(rows, "node long, size long, element long")
    return dict(group_by_rare_elements(elements_df, JACCARD_THRESHOLD).collect())


def test_similar_pairs_share_a_group(spark, as_if_large):
    rng = random.Random(0)
    pools = [range(start, start + 9) for start in range(0, 2_000, 10)]
    sets = [
        set(rng.sample(pool, rng.randint(3, 9))) for pool in pools for _ in range(3)
    ]
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    }
    groups = compute_groups(spark, sets)
    assert JACCARD_THRESHOLD in similarities.values()
    assert all(
        groups[a] == groups[b]
        for (a, b), similarity in similarities.items()
        if similarity >= JACCARD_THRESHOLD
    )


def test_shared_template_just_below_threshold_does_not_group_pages(spark):
    pages = [{*range(59), *range(start, start + 10)} for start in range(100, 3_000, 10)]
    assert compute_groups(spark, [*pages, pages[7] | {-1}]) == {7: 7, len(pages): 7}
