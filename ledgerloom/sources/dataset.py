"""Batch and streaming readers for a folder of input tables, always using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from ledgerloom import schemas
from ledgerloom.files import BATCH_BYTES, Folder, escape_glob
from ledgerloom.operators.documents import exported_blocks, exported_transactions
from ledgerloom.schemas import TableSpec
from ledgerloom.sources.keyed_table import KeyedTable

_JSON_DECODERS = {
    schemas.RAW_BLOCKS: exported_blocks,
    schemas.RAW_TRANSACTIONS: exported_transactions,
}


class Dataset:
    """Reader for the tables in a folder. Each table resolves to the first of these paths that exists:

    - `<name>.parquet`, a Parquet file or a folder of them;
    - `<name>.json`, node documents in JSON Lines format (raw_blocks and raw_transactions only);
    - `<name>`, a keyed table, so reports can run directly on a ledger maintained by ingestion.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        path = f"{self.folder}/{spec.name}"
        if self._exists(f"{path}.parquet"):
            return self.spark.read.schema(spec.ddl).parquet(f"{path}.parquet")
        if self._is_json(spec):
            return self._lines(spec).filter("reason is null").select(*spec.columns)
        if self._exists(path):
            return KeyedTable(self.spark, self.folder, spec).read()
        raise FileNotFoundError(f"{self.folder} has no table {spec.name}")

    def stream(self, spec: TableSpec, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the table's files as they arrive, up to `batch_bytes` (but at least one file) per micro-batch."""
        if self._exists(f"{self.folder}/{spec.name}.parquet"):
            return (
                self._reader(batch_bytes)
                .schema(spec.ddl)
                .parquet(f"{self._pattern(spec)}.parquet")
            )
        if self._is_json(spec):
            return (
                self._lines(spec, self._reader(batch_bytes))
                .filter("reason is null")
                .select(*spec.columns)
            )
        raise FileNotFoundError(f"{self.folder} has no files of {spec.name} to stream")

    def bad_lines(self, streaming: bool = False) -> list[DataFrame]:
        """Return the invalid lines skipped by `read` and `stream`, as one DataFrame of rejected rows per JSON table."""
        reader = self._reader(BATCH_BYTES) if streaming else None
        json_specs = filter(self._is_json, _JSON_DECODERS)
        parsed_tables = [
            self._lines(spec, reader).withColumn("table_name", lit(spec.name))
            for spec in json_specs
        ]
        return [
            df.filter("reason is not null").select(*schemas.REJECTED_ROWS.columns)
            for df in parsed_tables
        ]

    @property
    def blocks(self) -> DataFrame:
        return self.read(schemas.BTC_BLOCK)

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.BTC_TX_META)

    @property
    def inputs(self) -> DataFrame:
        return self.read(schemas.BTC_VIN)

    @property
    def outputs(self) -> DataFrame:
        return self.read(schemas.BTC_VOUT)

    @property
    def block_index(self) -> DataFrame:
        return self.read(schemas.BLOCK_INDEX)

    @property
    def raw_blocks(self) -> DataFrame:
        return self.read(schemas.RAW_BLOCKS)

    @property
    def raw_transactions(self) -> DataFrame:
        return self.read(schemas.RAW_TRANSACTIONS)

    @property
    def index_changes(self) -> DataFrame:
        return self.read(schemas.INDEX_CHANGES)

    @property
    def node_replies(self) -> DataFrame:
        return self.read(schemas.NODE_REPLIES)

    @property
    def messages(self) -> DataFrame:
        return self.read(schemas.TOPIC_MESSAGES)

    @property
    def known_addresses(self) -> DataFrame:
        return self.read(schemas.KNOWN_ADDRESSES)

    def _exists(self, path: str) -> bool:
        return Folder(self.spark, path).exists()

    def _is_json(self, spec: TableSpec) -> bool:
        path = f"{self.folder}/{spec.name}"
        return (
            spec in _JSON_DECODERS
            and not self._exists(f"{path}.parquet")
            and self._exists(f"{path}.json")
        )

    def _lines(
        self, spec: TableSpec, reader: DataStreamReader | None = None
    ) -> DataFrame:
        return _JSON_DECODERS[spec](
            (reader or self.spark.read).text(f"{self._pattern(spec)}.json")
        )

    def _pattern(self, spec: TableSpec) -> str:
        # The streaming file source accepts a single file only as a glob, so wrap the name in braces.
        return f"{escape_glob(self.folder)}/{{{spec.name}}}"

    def _reader(self, batch_bytes: int) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
        return self.spark.readStream.option("maxFileAge", "36500d").option(
            "maxBytesPerTrigger", batch_bytes
        )
