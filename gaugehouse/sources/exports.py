"""Export tables as plain Parquet folders for consumers that do not use this library."""

from uuid import uuid4

from pyspark.sql import DataFrame

from gaugehouse.session import apply_required_settings
from gaugehouse.sources.files import Location
from gaugehouse.sources.periods import write_partitioned
from gaugehouse.tables import Table

BACKUP_NAME = "_earlier"


def export_table(table: Table, df: DataFrame, folder: str) -> DataFrame:
    """Replace ``<folder>/<name>.parquet`` with ``df`` and read the export back.

    Tables with a period are partitioned into ``period=`` folders. Files are written to a hidden
    staging folder and renamed into place, so readers never see a partial export. Nothing is
    deleted: the previous export is moved to the hidden ``BACKUP_NAME`` folder.
    """
    spark = df.sparkSession
    version = f"{table.name}-{uuid4().hex}"
    apply_required_settings(spark)
    staging, target, backup = (
        Location(spark, f"{folder}/{name}")
        for name in (f"_{version}", f"{table.name}.parquet", f"{BACKUP_NAME}/{version}")
    )
    if table.period:
        write_partitioned(table, df, str(staging))
    else:
        df.write.parquet(str(staging))
    if (target.exists() and not target.rename(backup)) or not staging.rename(target):
        raise OSError(f"{staging} could not take the place of {target}")
    return spark.read.schema(df.schema).parquet(str(target)).select(df.columns)
