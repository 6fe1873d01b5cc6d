"""Jobs on stored tables: write modes, ordered reads and exports."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridspill.errors import UnknownWriteModeError
from gridspill.operators.selection import with_global_row_number
from gridspill.plans.grid_data import GridData
from gridspill.plans.stored import CURTAILMENT, SERIES_KEY, read_hourly, store_hourly
from gridspill.session import materialize, create_small_df
from gridspill.sources.csv_export import read_csv, write_csv
from gridspill.sources.schemas import CURTAILMENT_MEASURES
from gridspill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CURTAILMENT_EXPORT = "curtailment_csv"


def apply_writes(
    warehouse: Warehouse, table: str, writes: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply ``(mode, rows)`` writes in order, and return the table's row count and columns after each.

    A write with an unknown mode is recorded as rejected, and the remaining writes still run.
    """
    results = []
    for step, (mode, rows) in enumerate(writes, start=1):
        try:
            accepted, stored_rows = True, warehouse.write(table, rows, mode).stored_rows
        except UnknownWriteModeError as error:
            log.warning("write %d to table %s refused: %s", step, table, error)
            accepted, stored_rows = False, (
                warehouse.read(table).count() if warehouse.exists(table) else 0
            )
        columns = (
            sorted(warehouse.read(table).columns) if warehouse.exists(table) else []
        )
        results.append((step, mode, accepted, stored_rows, ",".join(columns)))
    schema = "step int, mode string, accepted boolean, stored_rows bigint, stored_columns string"
    return create_small_df(warehouse.spark, results, schema)


def table_write_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Acceptance-test a storage location by writing the hourly tables in every mode, returning one row per write.

    The first append creates the table and the second doubles it. A replace is idempotent and may change the schema. An
    unknown mode leaves the table unchanged.
    """
    data = GridData(spark, data_dir)
    curtailment = materialize(data.curtailment())
    writes = [
        (mode, curtailment)
        for mode in ("append", "append", "replace", "replace", "upsert")
    ]
    writes.append(("replace", data.generation_load()))
    return apply_writes(
        Warehouse(spark, out_dir), f"write_check_{uuid.uuid4().hex}", writes
    )


def read_in_time_order(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an hourly table ordered by timestamp and series key, with the row number in ``position``.

    Raises ``TableNotFoundError`` if the table does not exist.
    """
    return with_global_row_number(
        read_hourly(warehouse, table), ["timestamp", SERIES_KEY.get(table, "region")]
    )


def table_ordered_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the hourly curtailment table and read it back in timestamp order, with row numbers starting at 1."""
    warehouse = Warehouse(spark, out_dir)
    store_hourly(warehouse, CURTAILMENT, GridData(spark, data_dir).curtailment())
    return read_in_time_order(warehouse, CURTAILMENT)


def export_csv(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as CSV to ``warehouse.location(name)``, replacing the previous export, and read them back."""
    export_dir = warehouse.save(name, lambda path: write_csv(rows, path))
    log.info("export %s is in %s", name, export_dir)
    return read_csv(warehouse.spark, export_dir, rows.schema)


def curtailment_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the hourly curtailment table as portable CSV, and return the rows read back from the files."""
    curtailment = GridData(spark, data_dir).curtailment()
    export_df = curtailment.select("timestamp", *CURTAILMENT_MEASURES, "region")
    return export_csv(Warehouse(spark, out_dir), CURTAILMENT_EXPORT, export_df).select(
        *curtailment.columns
    )
