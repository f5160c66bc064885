"""Track processed input files so that incremental runs can skip them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from afterbell.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from afterbell.store.table import TableSpec
from afterbell.store.warehouse import Warehouse

# The key includes size and modification time, so a file overwritten in place counts as new.
_KEY_FIELDS = {"path": STRING, "length": BIGINT, "modified_at": TIMESTAMP}


class FileTracker:
    """Track processed files under ``path`` in table ``name``; ``notes`` adds metadata columns."""

    def __init__(
        self, warehouse: Warehouse, name: str, path: str, **notes: DataType
    ) -> None:
        self._table = warehouse[
            TableSpec(name, build_schema(**_KEY_FIELDS, **notes), tuple(_KEY_FIELDS))
        ]
        # The binaryFile source only lists files as long as the content column is not selected.
        files = warehouse.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        self._listing = files.select(
            "path",
            "length",
            col("modificationTime").alias("modified_at"),
            col("_metadata.file_path").alias("uri"),
        )

    def new(self) -> DataFrame:
        """Return the unprocessed files, including their ``uri``."""
        return self._listing.join(self._table.read(), list(_KEY_FIELDS), "left_anti")

    def known(self) -> DataFrame:
        """Return the processed files that still exist, with their metadata columns."""
        return self._table.read().join(self._listing, list(_KEY_FIELDS), "left_semi")

    def remember(self, files: DataFrame) -> None:
        """Mark files from :meth:`new` as processed and store their metadata columns."""
        self._table.compact()
        self._table.append(files.select(self._table.spec.schema.names))


def collect_paths(files: DataFrame) -> list[str]:
    """Collect file paths to the driver, which holds as much metadata to plan a scan anyway."""
    return [file.path for file in files.select("path").collect()]
