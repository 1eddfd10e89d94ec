"""Maintain and analyse the set of unspent transaction outputs (UTXOs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom.functions.arithmetic import floor_div, total
from ledgerloom.operators.chain import filter_confirmed
from ledgerloom.operators.concentration import compute_dominance
from ledgerloom.operators.spends import (
    OUTPUT_KEY,
    filter_addressed_outputs,
    explode_inputs,
    explode_outputs,
    get_referenced_outputs,
    unspent,
)
from ledgerloom.schemas import AMOUNT_TYPE, NONSTANDARD, table
from ledgerloom.scratch import scratch_scope, stage
from ledgerloom.sources.keyed_table import KeyedTable, generate_commit_label
from ledgerloom.sources.merging import insert_absent

UNSPENT_OUTPUTS = table(
    "unspent_outputs",
    OUTPUT_KEY,
    txid="string",
    vout_n="int",
    addr="string",
    val=AMOUNT_TYPE,
    source="string",
)
SPENT_OUTPUTS = table("spent_outputs", OUTPUT_KEY, txid="string", vout_n="int")


class UnspentOutputs:
    """A UTXO table seeded from a stored ledger and updated incrementally from exports.

    Spent keys are tracked as tombstones in a separate table, so exports can be merged out of order
    or replayed without reinserting a spent output.
    """

    def __init__(self, folder: str, inputs: DataFrame, outputs: DataFrame) -> None:
        self.table = KeyedTable(inputs.sparkSession, folder, UNSPENT_OUTPUTS)
        self.spent = KeyedTable(inputs.sparkSession, folder, SPENT_OUTPUTS)
        self.spent.seed(get_referenced_outputs(inputs))
        self.table.seed(
            outputs.join(self.spent.read(), OUTPUT_KEY, "left_anti").withColumn(
                "source", lit("stored")
            )
        )

    def merge(self, raw_transactions: DataFrame, block_index: DataFrame) -> None:
        """Insert the outputs of an export's confirmed transactions and delete the outputs they spend."""
        label = generate_commit_label("export")
        with scratch_scope():
            transactions = filter_confirmed(raw_transactions, block_index).select(
                "txid", "vin", "vout"
            )
            transactions = stage(transactions.dropDuplicates(["txid"]))
            spent_keys = stage(get_referenced_outputs(explode_inputs(transactions)))
            insert_absent(self.spent, spent_keys, label)

            outputs = (
                explode_outputs(transactions)
                .filter("val is not null")
                .fillna({"addr": NONSTANDARD})
            )
            existing_keys = self.spent.lookup(outputs).unionByName(
                self.table.lookup(outputs).select(*OUTPUT_KEY)
            )
            new_outputs = outputs.join(
                existing_keys, OUTPUT_KEY, "left_anti"
            ).withColumn("source", lit("export"))
            self.table.commit(
                label, added=new_outputs, removed=self.table.lookup(spent_keys)
            )


def holder_inequality(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return a single row of concentration metrics for unspent balances across all addresses."""
    balances = (
        unspent(filter_addressed_outputs(outputs), inputs)
        .groupBy("addr")
        .agg(total("val").alias("holding"))
    )
    return compute_dominance(
        balances,
        [],
        "holding",
        leaders=lambda num_holders: floor_div(num_holders + 99, 100),
    ).selectExpr(
        "holders",
        "held",
        "gini_index",
        "top_share",
        "leaders_share as top_percent_share",
        "control as control_holders",
    )
