"""Change log compaction for keyed tables."""

from pyspark.sql import DataFrame, SparkSession

from musicmart.operators.frames import create_local_df
from musicmart.storage.location import Location
from musicmart.storage.table import PROPERTIES_SUFFIX, KeyedTable


def compact_tables(spark: SparkSession, folder: str, min_batches: int = 1) -> DataFrame:
    """Compact the keyed tables in a folder and return the name and batch count of each compacted table.

    Reads slow down as batches accumulate, so run this periodically, while no other job is writing to the folder.
    """
    compacted = []
    for properties_file in Location(spark, folder).glob(f"*/*{PROPERTIES_SUFFIX}"):
        location = Location(spark, properties_file.uri.removesuffix(PROPERTIES_SUFFIX))
        table = KeyedTable.open(location)
        if table and table.batches >= max(min_batches, 1):
            compacted.append(("/".join(location.uri.split("/")[-2:]), table.batches))
            table.compact()
    return create_local_df(spark, compacted, "table_name string, batches int")
