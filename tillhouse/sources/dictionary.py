"""The code dictionary: a lookup table of names for payment types, ratings, refund reasons and other codes."""

from pyspark.sql import DataFrame

from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.inputs import Inputs


def read_dictionary(inputs: Inputs) -> DataFrame:
    """Read the current code dictionary as ``dic_code``, ``dic_name`` and ``parent_code``."""
    return inputs.table("dim_base_dic").selectExpr(
        "dic_code", "info.dic_name", "info.parent_code"
    )


def lookup_code_name(
    df: DataFrame,
    dictionary_df: DataFrame,
    code_column: str,
    name_column: str,
    how: str = "inner",
) -> DataFrame:
    """Look up ``code_column`` and add its name as ``name_column``. By default, rows with unknown codes are dropped."""
    return join_dimension(
        df,
        dictionary_df.selectExpr(
            f"dic_code AS {code_column}", f"dic_name AS {name_column}"
        ),
        [code_column],
        how,
    )
