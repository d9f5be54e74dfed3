"""In-memory row size estimation, since compressed file size gives no upper bound."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chandlery.functions.columns import sum_of

_SLOT_BYTES = 8


def estimate_variable_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row's variable-length fields. Other fields are not read."""
    quoted_names = ("`{}`".format(field.name.replace("`", "``")) for field in schema)
    sizes = map(
        _variable_length_bytes,
        map(F.col, quoted_names),
        (field.dataType for field in schema),
    )
    return _total([size for size in sizes if size is not None])


def _total(sizes: list[Column]) -> Column:
    return sum_of([F.lit(0).cast("long"), *map(F.zeroifnull, sizes)])


def _variable_length_bytes(value: Column, kind: DataType) -> Column | None:
    """Return a value's size excluding its row or array slot, or None for fixed-width types."""
    match kind:
        case StringType() | BinaryType():
            return F.octet_length(value)
        case StructType():
            return _total(
                [
                    _total_field_bytes(value[field.name], field.dataType)
                    for field in kind
                ]
            )
        case ArrayType(elementType=element_type):
            return F.aggregate(
                value,
                _total([]),
                lambda acc, x: acc + _total_field_bytes(x, element_type),
            )
        case MapType():
            key_bytes = _variable_length_bytes(
                F.map_keys(value), ArrayType(kind.keyType)
            )
            return key_bytes + _variable_length_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
    return None


def _total_field_bytes(value: Column, kind: DataType) -> Column:
    variable_bytes = _variable_length_bytes(value, kind)
    return (
        F.lit(_SLOT_BYTES)
        if variable_bytes is None
        else _SLOT_BYTES + F.zeroifnull(variable_bytes)
    )
