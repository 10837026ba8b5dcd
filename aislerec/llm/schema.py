"""Types as text for functions that take a schema, whatever columns are called."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def type_text(of: DataType) -> str:
    """Like ``simpleString``, with the names of fields in quotes."""
    if isinstance(of, StructType):
        names = [field.name.replace("`", "``") for field in of]
        return f"struct<{','.join(f'`{name}`:{type_text(field.dataType)}' for name, field in zip(names, of))}>"
    if isinstance(of, ArrayType):
        return f"array<{type_text(of.elementType)}>"
    if isinstance(of, MapType):
        return f"map<{type_text(of.keyType)},{type_text(of.valueType)}>"
    return of.simpleString()
