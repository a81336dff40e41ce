"""Tokenization of review comments for the text models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from cartlake.functions.text import fold

# Portuguese negation words, with accents removed. Each negates the rest of its clause.
NEGATIONS = ("nao", "nem", "nunca", "jamais")

NEGATION_PREFIX = "nao_"

_NEGATED_CLAUSE = rf"\b(?:{'|'.join(NEGATIONS)})\b([^.,;!?\n]*)"
_WORD_OR_EMOJI = r"([\p{L}\p{N}]+|\p{So})"


def with_terms(reviews: DataFrame) -> DataFrame:
    """Tokenize each review's full title and message into ``terms``, normalizing case and accents.

    Tokens that follow a negation in the same clause are prefixed with ``NEGATION_PREFIX``.
    """
    text = fold(concat_ws(". ", "review_comment_title", "review_comment_message"))
    token_pattern = lit(_WORD_OR_EMOJI)
    plain_terms = regexp_extract_all(
        regexp_replace("text", _NEGATED_CLAUSE, " "), token_pattern
    )
    negated_text = array_join(regexp_extract_all("text", lit(_NEGATED_CLAUSE)), " ")
    negated_terms = transform(
        regexp_extract_all(negated_text, token_pattern),
        lambda token: concat(lit(NEGATION_PREFIX), token),
    )
    terms = concat(plain_terms, negated_terms)
    return reviews.withColumn("text", text).withColumn("terms", terms).drop("text")
