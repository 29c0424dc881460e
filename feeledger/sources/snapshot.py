"""The database snapshot read once at start-up, and its rows reshaped into topic-style
envelopes so history and live events take the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.constants import (
    CURRENCY,
    CURRENCY_SNAPSHOT,
    FEE_MODULES,
    PUBLICATION,
    PUBLICATION_SNAPSHOT,
    TREASURY,
    TREASURY_FEE,
    TREASURY_FEE_SNAPSHOT,
    TREASURY_SNAPSHOT,
)
from feeledger.sources.tables import read_table

# Columns each snapshot table contributes to its envelope's data object.
SNAPSHOT_COLUMNS = {
    CURRENCY_SNAPSHOT: ("currency", "decimals", "transactionHash", "logIndex", "timestamp"),
    TREASURY_SNAPSHOT: ("blockNumber", "transactionIndex", "newTreasury", "transactionHash",
                        "logIndex", "timestamp"),
    TREASURY_FEE_SNAPSHOT: ("blockNumber", "transactionIndex", "newTreasuryFee",
                            "transactionHash", "logIndex", "timestamp"),
    PUBLICATION_SNAPSHOT: ("profileId", "pubId", "collectModuleReturnData", "type",
                           "collectModule"),
}
SNAPSHOT_TYPES = {
    CURRENCY_SNAPSHOT: CURRENCY,
    TREASURY_SNAPSHOT: TREASURY,
    TREASURY_FEE_SNAPSHOT: TREASURY_FEE,
    PUBLICATION_SNAPSHOT: PUBLICATION,
}
# Read order of the snapshot tables; it ranks snapshot rows among themselves.
SNAPSHOT_ORDER = (CURRENCY_SNAPSHOT, TREASURY_SNAPSHOT, TREASURY_FEE_SNAPSHOT,
                  PUBLICATION_SNAPSHOT)


def paid_snapshot_publications(publications: DataFrame) -> DataFrame:
    """Publications whose collect module is one of the four paid modules, case included.

    The ``isin`` filter reaches the Parquet scan as a pushed filter.
    """
    return publications.where(F.col("collectModule").isin(*FEE_MODULES))


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The paid publications of the snapshot with the columns the ledger reads."""
    pubs = read_table(spark, folder, PUBLICATION_SNAPSHOT)
    return paid_snapshot_publications(pubs).select(*SNAPSHOT_COLUMNS[PUBLICATION_SNAPSHOT])


def snapshot_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four snapshot reads: three change logs whole, publications filtered to paid."""
    tables = {name: read_table(spark, folder, name).select(*SNAPSHOT_COLUMNS[name])
              for name in (CURRENCY_SNAPSHOT, TREASURY_SNAPSHOT, TREASURY_FEE_SNAPSHOT)}
    tables[PUBLICATION_SNAPSHOT] = snapshot_scan(spark, folder)
    return tables


def rows_to_envelopes(table: DataFrame, name: str) -> DataFrame:
    """Snapshot rows as envelopes ``{"type", "data"}`` without an envelope timestamp.

    Null columns are written as JSON null. Also returns the row itself as JSON
    (``record``) and a per-table sequence (``arr_off``) that ranks rows in read order.
    """
    cols = SNAPSHOT_COLUMNS[name]
    row = F.struct(*[F.col(c) for c in cols])
    envelope = F.struct(F.lit(SNAPSHOT_TYPES[name]).alias("type"), row.alias("data"))
    return table.select(
        F.lit(SNAPSHOT_TYPES[name]).alias("type"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
        F.to_json(row, {"ignoreNullFields": "false"}).alias("record"),
        F.lit(name).alias("source"),
        F.lit(SNAPSHOT_ORDER.index(name)).alias("arr_part"),
        F.monotonically_increasing_id().alias("arr_off"),
    )


def snapshot_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """All snapshot envelopes: one per change-log row and per paid publication."""
    tables = snapshot_tables(spark, folder)
    out = None
    for name in SNAPSHOT_ORDER:
        part = rows_to_envelopes(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out
