"""Initialize a store and load externally maintained tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from masthead.jobs import issn_map
from masthead.operators import guards
from masthead.operators.frames import empty_dataframe
from masthead.schemas import CORE_TABLES
from masthead.store import TableStore


def initialize(store: TableStore) -> list[str]:
    """Create each missing core table as an empty table, and return the names of those created."""
    missing_tables = [name for name in CORE_TABLES if not store.has(name)]
    with store.change() as txn:
        for name in missing_tables:
            txn.replace(name, empty_dataframe(store.spark, CORE_TABLES[name].columns))
    return missing_tables


def load_table(
    store: TableStore, name: str, df: DataFrame, *, append: bool = False
) -> None:
    """Conform ``df`` to a core table's schema, then overwrite or append to that table.

    The load is rejected if it would leave the table with a null or duplicate key.
    """
    table_spec = CORE_TABLES[name]
    conformed = df.to(StructType.fromDDL(table_spec.columns))
    with store.change() as txn:
        written = (
            txn.append(name, conformed) if append else txn.replace(name, conformed)
        )
        if table_spec.key:
            full_table = store.read(name).unionByName(written) if append else written
            guards.require_unique_key(full_table, table_spec.key)
        if name == "issn_map":
            issn_map.write_mirror(txn)
    issn_map.expose_mirror(store)
