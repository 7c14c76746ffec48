"""Object keys: the paths of uploaded files, relative to the raw root directory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.functions.dates import ISO_DATE
from viewledger.schemas import Dataset


def extract_dataset(key: Column) -> Column:
    """Return the prefix before a key's first slash, or the whole key if it has none."""
    return F.substring_index(key, "/", 1)


def unescape_key(key: Column) -> Column:
    """Decode the equals signs that upload notifications encode as ``%3D``."""
    return F.replace(key, F.lit("%3D"), F.lit("="))


def key_pattern(dataset: Dataset) -> str:
    """Build a regex for the keys of a dataset's CSV files, with one capture group per partition column."""
    segments = (
        f"{name}=({ISO_DATE if name == 'inserted_date' else '[^/]+'})"
        for name in dataset.partition_by
    )
    return "/".join([dataset.name, *segments, r"[^/]+\.csv\z"])


def extract_partition_columns(key: Column, dataset: Dataset) -> dict[str, Column]:
    """Parse partition values from a key. ``inserted_date`` is null unless the key is a file of ``dataset``."""
    values = {
        name: F.get(
            F.regexp_extract_all(key, F.lit(f"^{key_pattern(dataset)}"), group), 0
        )
        for group, name in enumerate(dataset.partition_by, start=1)
    }
    return {**values, "inserted_date": values["inserted_date"].try_cast("date")}


def partition_path(dataset: Dataset) -> Column:
    """The ``key=value`` folders of a row, such as ``playlist_id=007/inserted_date=2025-01-31``."""
    segments = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in dataset.partition_by
    )
    return F.concat_ws("/", *segments)


def snapshot_path(dataset: Dataset, stem: str) -> Column:
    """Build the object key for a row's snapshot: ``dataset/key=value/.../stem_yyyy-MM-dd.csv``."""
    filename = F.concat(
        F.lit(f"{stem}_"), F.col("inserted_date").cast("string"), F.lit(".csv")
    )
    return F.concat_ws("/", F.lit(dataset.name), partition_path(dataset), filename)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Plus signs and strings with invalid escapes are left unchanged."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
