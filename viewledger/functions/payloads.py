"""Ad hoc access to JSON bodies, for fields that no declared schema covers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_field(body: Column, path: str, required: bool = False) -> Column:
    """Extract the value at a JSON path such as ``items[0].snippet.title`` as a string.

    A missing field returns null, or fails the job if it is ``required``.
    """
    value = F.try_variant_get(F.try_parse_json(body), f"$.{path}", "string")
    return (
        F.coalesce(value, F.raise_error(F.lit(f"missing field: {path}")))
        if required
        else value
    )
