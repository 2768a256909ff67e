"""Small test tables and reference implementations of shared operator logic. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import connect

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    a b block component component_id count digest group held_out ids keep_id kept length node number offset
    piece predicted row score shard slot start stretch word _salt
""".split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ten", "su", "ra", "vo", "ni"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null, empty, blank and very long texts, ties, a duplicate row, special characters and boundary IDs.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "Hello World"),
    (5, "hello world"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (7, generate_text(2, 150_000)),
    (8, "x" * 70_000),
    (9, "Ünïcödé 漢字　🙂 it's \x00 <|endoftext|>"),
    (10, "12345 !!!"),
    (None, "a row without an id"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def create_texts_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )


def save(df: DataFrame, data_dir: object, name: str = "documents") -> str:
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    return connect(data_dir).sql(f"SELECT {', '.join(columns)} FROM {table}").fetchall()


def reference_tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
