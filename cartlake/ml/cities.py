"""Map city name variants to canonical names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    levenshtein,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)

from cartlake.functions.measures import total
from cartlake.functions.text import clean_city, clean_state, clean_zip, fold
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import materialize

# A name is treated as a typo only if the similar name is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 20


def build_city_name_mapping(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Map each raw city name, per cleaned state, to its ``canonical_city``.

    Names match if they differ only in case, accents, whitespace, punctuation or a district suffix.
    A rare name is also merged into the most frequent name in its zip prefix if their edit distance
    is 1. The most frequent spelling becomes the canonical one.
    """
    tables = {"customer": customers, "seller": sellers, "geolocation": geolocation}
    raw_names = union_by_name(
        df.select(
            col(f"{source}_city").alias("city"),
            col(f"{source}_state").alias("state"),
            col(f"{source}_zip_code_prefix").alias("zip_code"),
            lit(source).alias("party"),
        )
        for source, df in tables.items()
    )
    mentions = materialize(
        raw_names.where("city IS NOT NULL")
        .groupBy("city", "state", "zip_code", "party")
        .agg(F.count("*").alias("mentions"))
        .withColumns({"state": clean_state("state"), "zip_code": clean_zip("zip_code")})
        .withColumn("spelling", _normalize_city("city"))
        .withColumn("city_key", regexp_replace(fold("spelling"), r"[^\p{L}\p{N}]+", ""))
    )
    counts = {
        f"{source}_rows": total("mentions", where=col("party") == source)
        for source in tables
    }
    variants = mentions.groupBy("state", "city", "city_key").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    canonical = _resolve_canonical_names(mentions.where("city_key <> ''"))
    return join_dimension(variants, canonical, "city_key", keys_from=mentions).select(
        "state", "city", "canonical_city", *counts
    )


def _normalize_city(city_col: str) -> Column:
    without_district = regexp_replace(city_col, r"(?s)(?<=\S)\s*([,/(]|\s-\s).*", "")
    return clean_city(regexp_replace(without_district, r"\p{IsWhite_Space}+", " "))


def _get_most_frequent(mentions: DataFrame, value_col: str, per: str) -> DataFrame:
    """Return the most frequent ``value_col`` and the total ``mentions`` for each ``per`` group."""
    return (
        mentions.dropna(subset=[value_col, per])
        .groupBy(per, value_col)
        .agg(F.sum("mentions").alias("uses"))
        .groupBy(per)
        .agg(
            max_by(value_col, struct("uses", value_col)).alias(value_col),
            F.sum("uses").alias("mentions"),
        )
    )


def _resolve_canonical_names(mentions: DataFrame) -> DataFrame:
    """Resolve canonical names, comparing each name only with the top one in its main zip prefix."""
    names = _get_most_frequent(mentions, "spelling", per="city_key")
    primary_zips = _get_most_frequent(mentions, "zip_code", per="city_key").drop(
        "mentions"
    )
    top_city_by_zip = (
        _get_most_frequent(mentions, "city_key", per="zip_code")
        .drop("mentions")
        .join(names, "city_key")
        .select("zip_code", struct("city_key", "spelling", "mentions").alias("leader"))
    )
    is_rare = col("leader.mentions") >= _TYPO_FREQUENCY_RATIO * col("mentions")
    is_typo = is_rare & (levenshtein("city_key", "leader.city_key", threshold=1) == 1)
    canonical = when(is_typo, col("leader.spelling")).otherwise(col("spelling"))
    return join_dimension(
        names.join(primary_zips, "city_key", "left"), top_city_by_zip, "zip_code"
    ).select("city_key", canonical.alias("canonical_city"))
