"""Audit the marts and publish them to consumers without exposing the underlying lake."""

import logging
from collections.abc import Sequence

from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.quality.audit import validate_control_totals
from cartlake.sources.lake import Lake, Layer

log = logging.getLogger(__name__)

CONSUMER_SCHEMA = "analytics"


def audit_marts(lake: Lake) -> None:
    """Raise ``AuditFailed`` unless all control totals of the stored marts are as expected."""
    marts = {mart: lake.gold.read(mart) for mart in GOLD_TABLES}
    validate_control_totals(marts, Tables.from_silver(lake.silver))
    log.info("all marts agree with the facts")


def publish(
    gold: Layer, schema: str = CONSUMER_SCHEMA, marts: Sequence[str] = GOLD_TABLES
) -> list[str]:
    """Expose each mart as the view ``<schema>.<mart>`` and return the view names.

    Views copy no data, are read-only, and reflect data and schema changes in the gold layer.
    """
    spark = gold.spark
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": schema})
    view_names = {mart: f"{schema}.{mart}" for mart in marts}
    for mart, view in view_names.items():
        if not spark.catalog.tableExists(gold.catalog_name(mart)):
            gold.register(mart, gold.read_stored(mart).schema)
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(view)} WITH SCHEMA EVOLUTION"
            f" AS SELECT * FROM {_quote_identifier(gold.catalog_name(mart))}"
        )
    return list(view_names.values())


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
