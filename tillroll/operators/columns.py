"""Column-level operators: standard names, projections and text scrubbing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.text import strip_line_breaks_expr


def normalized_name(name: str) -> str:
    """Compare column names loosely: case, spaces and '-' do not matter.

    'Product ID', 'Product Id', 'product_id' and 'Product_Id' all become
    'product_id'; 'Sub-Category' becomes 'sub_category'.
    """
    return re.sub(r"[\s\-]+", "_", name.strip()).lower()


def standardize(df: DataFrame, standard_names: Sequence[str]) -> DataFrame:
    """Select the source columns matching ``standard_names``, renamed, in that order.

    Source names bind loosely (see :func:`normalized_name`); other columns are
    dropped and values are copied unchanged.  A missing column is an error.
    """
    by_normal: dict[str, str] = {}
    for source in df.columns:
        by_normal.setdefault(normalized_name(source), source)
    missing = [name for name in standard_names if normalized_name(name) not in by_normal]
    if missing:
        raise ValueError(f"columns {missing} not found among {df.columns}")
    return df.select(
        *[F.col(f"`{by_normal[normalized_name(name)]}`").alias(name) for name in standard_names]
    )


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order, every row kept."""
    return df.select(*columns)


def strip_line_breaks(df: DataFrame) -> DataFrame:
    """Delete every CR and LF from all string columns; other columns untouched."""
    return df.select(
        *[
            strip_line_breaks_expr(F.col(f"`{field.name}`")).alias(field.name)
            if isinstance(field.dataType, StringType)
            else F.col(f"`{field.name}`")
            for field in df.schema.fields
        ]
    )
