"""Case conversion and the tokenizer shared by models, training and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreflow.functions.columns import quoted


def upper_case(text_column: str) -> Column:
    return F.expr(_case_mapping_sql("upper", text_column))


def tokens(text_column: str) -> Column:
    """Lowercase the text, split it on ASCII whitespace and drop empty tokens."""
    return F.expr(tokens_sql(text_column))


def tokens_sql(text_column: str) -> str:
    """Return the `tokens` expression as SQL so that it can be saved in a pipeline stage."""
    return rf"array_remove(split({_case_mapping_sql('lower', text_column)}, r'\s'), '')"


def _case_mapping_sql(function_name: str, text_column: str) -> str:
    """Use Unicode's default case mapping. Without a collation, Spark uses the executor's locale."""
    return f"{function_name}({quoted(text_column)} COLLATE UNICODE) COLLATE UTF8_BINARY"
